-- How often each value of each text column occurs.
WITH texts AS (
    FROM (SELECT sk_id_curr, COLUMNS('_type$|_status$|own_car$|_note$') FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
)
SELECT column_name, value, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS position
FROM texts WHERE value IS NOT NULL GROUP BY column_name, value
