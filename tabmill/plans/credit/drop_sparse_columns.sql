-- Whether each application column is present in at least 80% of the rows.
WITH fields AS (
    FROM (
        SELECT row_number() OVER () AS row_no, if(
            typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan',
            NULL, COLUMNS(*)::VARCHAR
        )
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), places AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position
    FROM (DESCRIBE application_train)
)
SELECT column_name, position, count(value) AS present_count, count(*) * 4 // 5 AS required_count,
    count(value) >= count(*) * 4 // 5 AS kept
FROM fields JOIN places USING (column_name)
GROUP BY ALL
