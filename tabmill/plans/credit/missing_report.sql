-- The application columns with gaps, from the fewest to the most.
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
    (row_number() OVER (ORDER BY missing_count, column_name) - 1)::INT AS position
FROM fields GROUP BY column_name HAVING missing_count > 0
