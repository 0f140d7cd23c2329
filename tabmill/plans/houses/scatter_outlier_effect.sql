-- Houses per cell of price and living area, before and after the outlier filter.
WITH scored AS (
    SELECT sale_price AS x, gr_liv_area AS y,
        (ln(1 + sale_price) - avg(ln(1 + sale_price)) OVER ())
        / nullif(stddev_pop(ln(1 + sale_price)) OVER (), 0) AS log_z
    FROM houses
), placed AS (
    SELECT log_z,
        if(min(x) OVER () = max(x) OVER (), 25, least(floor(
            (x - min(x) OVER ()) * 50 / (max(x) OVER () - min(x) OVER ())
        ), 49))::INT AS price_bin,
        if(min(y) OVER () = max(y) OVER (), 25, least(floor(
            (y - min(y) OVER ()) * 50 / (max(y) OVER () - min(y) OVER ())
        ), 49))::INT AS area_bin
    FROM scored WHERE y IS NOT NULL
)
SELECT price_bin, area_bin, count(*) AS rows_before,
    count(*) FILTER (abs(log_z) < 2.5) AS rows_after
FROM placed GROUP BY ALL
