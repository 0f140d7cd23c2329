-- Every customer's place in the sorted target.
SELECT id, target, ln(1 + target) AS log_target,
    row_number() OVER (ORDER BY target, id) - 1 AS position
FROM value_train
