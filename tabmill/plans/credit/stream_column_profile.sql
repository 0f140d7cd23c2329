-- The batch figures that the stream must end at.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT COLUMNS('^days_|^credit_day|^cnt_|^amt_')::DOUBLE FROM bureau
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM numbers GROUP BY ALL
