-- Exact statistics of every numeric column of both tables.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM value_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), new_numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM value_test
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT dataset, column_name, count(value) AS value_count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT 'train' AS dataset, * FROM numbers UNION ALL SELECT 'test', * FROM new_numbers)
GROUP BY ALL
