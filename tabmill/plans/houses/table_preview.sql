-- The first ten houses, with the table's shape.
WITH sales AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM houses
)
SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS position, *, count(*) OVER () AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE houses)) AS column_count
FROM sales ORDER BY id LIMIT 10
