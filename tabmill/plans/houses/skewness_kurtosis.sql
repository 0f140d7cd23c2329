-- Population skewness and excess kurtosis of every numeric column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (
            id, neighborhood, heating_qc, exter_qual, alley, remarks, sold_on
        ))::DOUBLE FROM houses
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name, count(value) AS value_count,
    if(min(value) < max(value), avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5, NULL) AS skewness,
    if(min(value) < max(value), avg(gap ^ 4) / avg(gap ^ 2) ^ 2 - 3, NULL) AS kurtosis
FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS gap FROM numbers)
GROUP BY ALL
