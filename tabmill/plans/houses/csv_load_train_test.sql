-- The typed records of the good CSV lines.
WITH split AS (
    SELECT *, if(dataset = 'train', 10, 9) AS expected,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            .list_transform(lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
            .list_transform(lambda f: if(
                f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f
            )) AS fields
    FROM house_csv_lines WHERE line_no > 1 AND line <> ''
), cells AS (
    SELECT line_id, dataset, unnest(fields) AS value, generate_subscripts(fields, 1) AS place
    FROM split WHERE well_quoted AND len(fields) = expected
), judged AS (
    SELECT *,
        regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL AS whole,
        regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(value AS DOUBLE)), false) AS fractional
    FROM cells
), misfits AS (
    SELECT line_id, min(place) AS place FROM judged
    WHERE value IS NOT NULL
        AND (place IN (1, 4, 10) AND NOT whole OR place IN (3, 5, 6) AND NOT fractional)
    GROUP BY ALL
)
SELECT line_id, dataset, try_cast(fields[1] AS BIGINT) AS id, fields[2] AS neighborhood,
    try_cast(fields[3] AS DOUBLE) AS lot_frontage, try_cast(fields[4] AS BIGINT) AS gr_liv_area,
    try_cast(fields[5] AS DOUBLE) AS bsmt_full_bath, try_cast(fields[6] AS DOUBLE) AS garage_area,
    fields[7] AS heating_qc, fields[8] AS exter_qual, fields[9] AS remarks,
    try_cast(fields[10] AS BIGINT) AS sale_price
FROM split ANTI JOIN misfits USING (line_id)
WHERE well_quoted AND len(fields) = expected
