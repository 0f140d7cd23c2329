-- Exact statistics of the target and of its logarithm.
SELECT column_name, count(value) AS value_count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT target, ln(1 + target) AS log_target FROM value_train)
UNPIVOT (value FOR column_name IN (target, log_target))
GROUP BY ALL
