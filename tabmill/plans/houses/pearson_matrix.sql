-- The correlation of every pair of numeric columns.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (
            id, neighborhood, heating_qc, exter_qual, alley, remarks, sold_on
        ))::DOUBLE FROM houses
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), places AS (
    SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position
    FROM (DESCRIBE houses)
), placed AS (
    FROM numbers JOIN places USING (column_name)
), pairs AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, a.position AS place_a,
        count(a.value + b.value) AS pair_rows, nullif(corr(a.value, b.value), 'NaN') AS r
    FROM placed a JOIN placed b ON a.id = b.id AND a.position < b.position
    GROUP BY ALL
)
SELECT col_a, col_b, pair_rows, r FROM pairs
