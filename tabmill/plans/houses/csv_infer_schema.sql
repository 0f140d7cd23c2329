-- The narrowest type of each CSV column in each dataset, and the wider of the two.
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
), widths AS (
    SELECT dataset, place, count(*) - count(value) AS missing, coalesce(
        max(if(whole, 1, if(fractional, 2, 3))) FILTER (value IS NOT NULL), 2
    ) AS width, ['bigint', 'double', 'string'][width] AS type_name
    FROM judged GROUP BY dataset, place
)
SELECT (FROM header)[place] AS column_name, (place - 1)::INT AS position,
    max(type_name) FILTER (dataset = 'train') AS train_type,
    max(type_name) FILTER (dataset = 'test') AS test_type, arg_max(type_name, width) AS common_type,
    max(missing) FILTER (dataset = 'train') AS train_missing,
    max(missing) FILTER (dataset = 'test') AS test_missing
FROM widths GROUP BY place
