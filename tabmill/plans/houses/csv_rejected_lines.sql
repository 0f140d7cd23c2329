-- The bad CSV lines with their reasons.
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
), header AS (
    SELECT string_split(any_value(line), ',') AS names
    FROM house_csv_lines WHERE line_no = 1 AND dataset = 'train'
), misfits AS (
    SELECT line_id, min(place) AS place FROM judged
    WHERE value IS NOT NULL
        AND (place IN (1, 4, 10) AND NOT whole OR place IN (3, 5, 6) AND NOT fractional)
    GROUP BY ALL
)
SELECT line_id, file_name, line_no, line,
    CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(fields) <> expected THEN 'field_count'
        WHEN place IS NOT NULL THEN 'type' END AS reason,
    (FROM header)[place] AS bad_column
FROM split LEFT JOIN misfits USING (line_id)
WHERE reason IS NOT NULL
