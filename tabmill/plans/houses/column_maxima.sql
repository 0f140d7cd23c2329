-- The largest value of every column.
WITH sales AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM houses
)
SELECT max(COLUMNS(*)) FROM sales
