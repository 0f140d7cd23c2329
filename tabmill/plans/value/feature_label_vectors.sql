-- The non-zero varying features of every customer.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, target, COLUMNS(* EXCLUDE (id, target))::DOUBLE FROM value_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, target))))
), new_numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM value_test
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), places AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position
    FROM (DESCRIBE value_train)
), features AS (
    SELECT column_name, (row_number() OVER (ORDER BY position) - 1)::INT AS number
    FROM numbers JOIN places USING (column_name)
    GROUP BY column_name, position HAVING count(DISTINCT value) <> 1
)
SELECT dataset, id, ln(1 + target) AS label, count(*)::INT AS feature_count,
    coalesce(list(number ORDER BY number) FILTER (value <> 0), []) AS positions,
    coalesce(list(value ORDER BY number) FILTER (value <> 0), []) AS amounts
FROM (
    SELECT 'train' AS dataset, * FROM numbers
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM new_numbers
) JOIN features USING (column_name)
GROUP BY ALL
