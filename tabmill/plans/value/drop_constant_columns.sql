-- Whether each feature has exactly one distinct value in training.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, target, COLUMNS(* EXCLUDE (id, target))::DOUBLE FROM value_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, target))))
)
SELECT column_name AS feature, count(DISTINCT value) = 1 AS dropped,
    if(dropped, min(value), NULL) AS constant_value
FROM numbers GROUP BY column_name
