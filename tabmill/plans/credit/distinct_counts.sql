-- Gaps and distinct values of every application column.
WITH fields AS (
    FROM (
        SELECT row_number() OVER () AS row_no, if(
            typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)::VARCHAR
        )
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT column_name, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count
FROM fields GROUP BY ALL
