-- Kind, completeness and statistics of every column of the history tables.
WITH credits AS (
    FROM (
        SELECT row_number() OVER () AS row_no, if(
            typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)::VARCHAR
        )
        FROM bureau
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), balances AS (
    FROM (
        SELECT row_number() OVER () AS row_no, if(
            typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)::VARCHAR
        )
        FROM bureau_balance
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), credit_places AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position
    FROM (DESCRIBE bureau)
), balance_places AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position
    FROM (DESCRIBE bureau_balance)
), typed AS (
    SELECT * RENAME (value AS text),
        CASE WHEN column_type LIKE '%INT%' THEN 'integer' WHEN column_type = 'DOUBLE' THEN 'float'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind
    FROM (
        SELECT 'bureau' AS table_name, * FROM credits JOIN credit_places USING (column_name)
        UNION ALL SELECT 'bureau_balance', * FROM balances JOIN balance_places USING (column_name)
    )
)
SELECT table_name, column_name, position, kind, count(*) AS row_count,
    count(text) AS value_count, count(text) < count(*) AS has_nulls,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT *, if(kind IN ('integer', 'float'), text, NULL)::DOUBLE AS value FROM typed)
GROUP BY ALL
