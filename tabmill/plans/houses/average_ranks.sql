-- Every value's rank in its column, with ties sharing their mean.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (
            id, neighborhood, heating_qc, exter_qual, alley, remarks, sold_on
        ))::DOUBLE FROM houses
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id, column_name, value,
    rank() OVER (PARTITION BY column_name ORDER BY value)
        + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS average_rank
FROM numbers WHERE value IS NOT NULL
