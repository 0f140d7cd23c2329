-- The houses whose log price lies within 2.5 standard deviations.
WITH sales AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM houses
)
SELECT *,
    (ln(1 + sale_price) - avg(ln(1 + sale_price)) OVER ())
        / nullif(stddev_pop(ln(1 + sale_price)) OVER (), 0) AS log_z
FROM sales QUALIFY abs(log_z) < 2.5
