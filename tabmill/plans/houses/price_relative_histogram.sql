-- The share of the houses in 50 price bins, with markers.
WITH points AS (
    SELECT 'raw' AS series, sale_price::DOUBLE AS x, 50 AS bins FROM houses
), ranges AS (
    SELECT series, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
        max(x) + margin AS high, avg(x) AS mean, stddev_pop(x) AS std
    FROM points GROUP BY series, bins
), counts AS (
    SELECT series, least(floor((x - low) * bins / (high - low)), bins - 1) AS bin, count(*) AS hits
    FROM points JOIN ranges USING (series, bins) GROUP BY ALL
), histogram AS (
    SELECT *, low + bin * (high - low) / bins AS lower_edge,
        low + (bin + 1) * (high - low) / bins AS upper_edge, coalesce(hits, 0) AS row_count
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (series, bin)
)
SELECT bin, lower_edge, upper_edge, row_count, row_count / sum(row_count) OVER () AS share,
    mean AS price_mean, (SELECT quantile_cont(x, 0.25) FROM points) AS price_q1,
    (SELECT quantile_cont(x, 0.5) FROM points) AS price_median,
    (SELECT quantile_cont(x, 0.75) FROM points) AS price_q3
FROM histogram
