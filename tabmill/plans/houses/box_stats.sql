-- Quartiles, whiskers and outlier counts of two columns.
WITH measured AS (
    SELECT 'gr_liv_area_m2' AS measure, gr_liv_area::DOUBLE AS value, 0.092903 AS unit FROM houses
    UNION ALL SELECT 'bsmt_full_bath', bsmt_full_bath, 1 FROM houses
), boxes AS (
    SELECT measure, quantile_cont(value, [0.25, 0.5, 0.75]) AS q,
        q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM measured GROUP BY measure
)
SELECT measure, count(value) AS value_count,
    q[1] * unit AS q1, q[2] * unit AS median, q[3] * unit AS q3,
    least(q[1], min(value) FILTER (value >= low)) * unit AS whisker_low,
    greatest(q[3], max(value) FILTER (value <= high)) * unit AS whisker_high,
    count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM measured JOIN boxes USING (measure)
GROUP BY measure, q, unit
