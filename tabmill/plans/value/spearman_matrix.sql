-- Rank correlations among the features above 0.11.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, target, COLUMNS(* EXCLUDE (id, target))::DOUBLE FROM value_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, target))))
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY column_name ORDER BY target)
            + (count(*) OVER (PARTITION BY column_name, target) - 1) / 2 AS target_rank
    FROM numbers
), screened AS (
    SELECT column_name AS feature, count(*) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count, distinct_count = 1 AS is_constant,
        if(missing_count = 0, nullif(corr(value_rank, target_rank), 'NaN'), NULL) AS rho
    FROM ranked GROUP BY column_name
), strongest AS (
    FROM ranked WHERE column_name IN (SELECT feature FROM screened WHERE abs(rho) > 0.11)
)
SELECT a.column_name AS col_a, b.column_name AS col_b, corr(a.value_rank, b.value_rank) AS pair_rho
FROM strongest a JOIN strongest b USING (id)
GROUP BY ALL
