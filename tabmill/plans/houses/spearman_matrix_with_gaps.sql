-- Rank correlation of every ordered pair of numeric house columns, over the houses that have both.
WITH measures AS (
    SELECT column_name AS name FROM (DESCRIBE houses)
    WHERE column_name != 'id' AND column_type NOT IN ('VARCHAR', 'DATE')
), cells AS (
    SELECT id, name, value
    FROM (UNPIVOT (SELECT id, TRY_CAST(COLUMNS(* EXCLUDE (id, sold_on)) AS DOUBLE) FROM houses)
          ON COLUMNS(* EXCLUDE id))
    WHERE name IN (FROM measures) AND NOT isnan(value)
), ranked AS (
    SELECT a.name AS col_a, b.name AS col_b,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
            + count(*) OVER (PARTITION BY a.name, b.name, a.value) / 2 AS x,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
            + count(*) OVER (PARTITION BY a.name, b.name, b.value) / 2 AS y
    FROM cells a JOIN cells b USING (id)
)
SELECT a.name AS col_a, b.name AS col_b, count(x) AS pair_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
FROM measures a CROSS JOIN measures b
LEFT JOIN ranked ON ranked.col_a = a.name AND ranked.col_b = b.name
GROUP BY a.name, b.name
