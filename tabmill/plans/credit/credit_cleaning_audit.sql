-- Rows and columns of each credit table after each cleaning step.
WITH applications AS (
    FROM (
        SELECT row_number() OVER () AS row_no, if(
            typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)::VARCHAR
        )
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), credits AS (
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
), loaded AS MATERIALIZED (
    SELECT 'application_train' AS table_name, * FROM applications
    UNION ALL SELECT 'bureau', * FROM credits
    UNION ALL SELECT 'bureau_balance', * FROM balances
), judged AS (
    SELECT *,
        bool_and(value IS NOT NULL OR NOT dense) OVER (PARTITION BY table_name, row_no) AS complete
    FROM (
        SELECT *, count(value) OVER w >= count(*) OVER w * 4 // 5 AS dense
        FROM loaded WINDOW w AS (PARTITION BY table_name, column_name)
    )
), per_column AS (
    SELECT table_name, column_name, dense, count(*) AS loaded, count_if(complete) AS whole,
        count(DISTINCT value) FILTER (complete) <> 1 AS varies
    FROM judged GROUP BY ALL
), per_table AS (
    SELECT table_name, [max(loaded), max(loaded), max(whole), max(whole)] AS row_counts,
        [count(*), count_if(dense), count_if(dense), count_if(dense AND varies)] AS column_counts
    FROM per_column GROUP BY ALL
)
SELECT table_name, unnest([0, 1, 2, 3]) AS stage_no,
    unnest(['loaded', 'dense_columns', 'complete_rows', 'varying_columns']) AS stage,
    unnest(row_counts)::BIGINT AS row_count, unnest(column_counts)::INT AS column_count
FROM per_table
