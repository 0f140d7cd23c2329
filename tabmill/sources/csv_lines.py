"""Strict parsing of CSV files that have one record per line and may contain malformed lines.

Spark's CSV reader silently repairs invalid quoting and cannot report why a record failed. This
module validates raw lines (``dataset``, ``file_name``, ``line_no``, ``line``) with built-in
expressions, so the same code handles batch and streaming input without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    row_number,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from tabmill.functions.columns import with_columns_no_inline, collection_literal, quote
from tabmill.sources.csv_values import (
    INFERRED_TYPES,
    infer_field_types,
    null_if_missing_sql,
    strict_cast_sql,
)

SKIPPED = "skipped"
LOADED = "loaded"
REJECTED = "rejected"

# Match a field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers keep matching time linear and stack depth constant regardless of line length.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_UNQUOTE_SQL = (
    """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
)


@dataclass(frozen=True)
class CsvLayout:
    """Column data types and the expected header columns of each dataset, in order."""

    types: Mapping[str, str]
    headers: Mapping[str, Sequence[str]]


def read_lines(
    spark: SparkSession, input_dir: str, datasets: Sequence[str]
) -> DataFrame:
    """Read the ``<dataset>*.csv`` files in a directory as numbered lines.

    Each file may be a directory of part files, which are ordered by name; a header repeated in a
    part file is numbered as line 1. Lines are numbered within each input split and then offset
    by the cumulative line count, so no task has to hold an entire file.
    """
    pattern = f"{input_dir}/{{{','.join(datasets)}}}*.csv"
    csv_dir_pattern = r"^.*/([^/]+\.csv)/[^/]+$"
    raw_df = spark.read.text(pattern).selectExpr(
        f"coalesce(nullif(regexp_extract(_metadata.file_path, r'{csv_dir_pattern}'), ''), "
        "_metadata.file_name) AS file_name",
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    split_keys = ["file_name", "part", "split_start"]
    file_window = "OVER (PARTITION BY file_name ORDER BY part, split_start)"
    split_stats_df = raw_df.groupBy(*split_keys).agg(
        count("*").alias("count"), expr("min_by(xxhash64(line), read_order) AS opening")
    )
    offsets_df = split_stats_df.selectExpr(
        *split_keys,
        f"split_start = 0 AND opening = first(opening) {file_window} AS has_header",
        f"sum(count) {file_window} - count AS before_in_file",
        "sum(count) OVER (ORDER BY file_name, part, split_start) - count AS before_in_folder",
    )
    split_line_no = row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    numbered_df = raw_df.withColumn("in_split", split_line_no).join(
        offsets_df, split_keys
    )

    longest_first = sorted(datasets, key=len, reverse=True)
    dataset = coalesce(
        *[when(col("file_name").startswith(d), d) for d in longest_first]
    )
    return numbered_df.select(
        expr("before_in_folder + in_split AS line_id"),
        dataset.alias("dataset"),
        "file_name",
        expr(
            "IF(has_header AND in_split = 1, 1, int(before_in_file + in_split)) AS line_no"
        ),
        "line",
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array of unquoted values, or null if the line has invalid quoting."""
    matches = regexp_extract_all(expr("line || ','"), lit(_FIELD_PATTERN), 1)
    fields_sql = f"IF(array_join(_matches, ',') = line, transform(_matches, f -> {_UNQUOTE_SQL}), NULL)"
    matched_df = with_columns_no_inline(lines, _matches=matches)
    return with_columns_no_inline(matched_df, fields=expr(fields_sql)).drop("_matches")


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each line, adding ``outcome``, ``reason``, ``bad_column`` and a typed ``record``.

    Headers and empty lines are skipped. Rejection reasons, in order of precedence, are
    ``quoting``, ``field_count`` and ``type``. A header that differs from the layout fails the job.
    """
    header = collection_literal(dict(layout.headers), "map<string,array<string>>")[
        col("dataset")
    ]
    field_indices = {
        dataset: [names.index(c) if c in names else -1 for c in layout.types]
        for dataset, names in layout.headers.items()
    }
    field_sql = null_if_missing_sql("get(fields, place)")
    aligned_df = with_columns_no_inline(
        split_fields(lines).withColumn(
            "_places",
            collection_literal(field_indices, "map<string,array<int>>")[col("dataset")],
        ),
        _texts=expr(f"transform(_places, place -> {field_sql})"),
    )
    cast_exprs = [
        f"{strict_cast_sql(f'_texts[{i}]', data_type)} AS {quote(name)}"
        for i, (name, data_type) in enumerate(layout.types.items())
    ]
    typed_df = with_columns_no_inline(
        aligned_df, record=expr(f"struct({', '.join(cast_exprs)})")
    )

    first_invalid_column = coalesce(
        *[
            when(
                expr(f"_texts[{i}] IS NOT NULL AND record.{quote(name)} IS NULL"), name
            )
            for i, name in enumerate(layout.types)
        ]
    )
    header_error = expr("'unexpected header in ' || file_name || ': ' || line")
    is_header = col("line_no") == 1
    status = (
        when(is_header & ~col("fields").eqNullSafe(header), raise_error(header_error))
        .when(is_header | (col("line") == ""), SKIPPED)
        .when(col("fields").isNull(), "quoting")
        .when(~size("fields").eqNullSafe(size(header)), "field_count")
        .when(first_invalid_column.isNotNull(), "type")
        .otherwise(LOADED)
    )
    is_accepted = col("_verdict").isin(SKIPPED, LOADED)
    return with_columns_no_inline(typed_df, _verdict=status).select(
        *lines.columns,
        when(is_accepted, col("_verdict")).otherwise(REJECTED).alias("outcome"),
        when(~is_accepted, col("_verdict")).alias("reason"),
        when(col("_verdict") == "type", first_invalid_column).alias("bad_column"),
        "record",
    )


def get_valid_records(
    classified_df: DataFrame, keep_columns: Sequence[str] = ("line_id", "dataset")
) -> DataFrame:
    """Return the typed records parsed from valid lines."""
    return classified_df.filter(col("outcome") == LOADED).select(
        *keep_columns, "record.*"
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reason`` and ``bad_column``."""
    return classified_df.filter(col("outcome") == REJECTED).drop("outcome", "record")


def count_line_outcomes(
    df: DataFrame, by: Sequence[str] = ("dataset", "file_name")
) -> DataFrame:
    """Count the lines in each group, in total and per ``outcome``."""
    count_exprs = [
        count_if(col("outcome") == o).alias(f"{o}_lines")
        for o in (SKIPPED, LOADED, REJECTED)
    ]
    return df.groupBy(*by).agg(count("*").alias("line_count"), *count_exprs)


def read_headers(lines: DataFrame, datasets: Sequence[str]) -> dict[str, list[str]]:
    """Return each dataset's column names; raise if headers are malformed or inconsistent."""
    header_lines = lines.filter((col("line_no") == 1) & col("dataset").isin(*datasets))
    distinct_headers_df = (
        split_fields(header_lines).select("dataset", "fields").distinct()
    )
    header_rows = distinct_headers_df.limit(len(datasets) + 1).collect()
    headers = {dataset: fields for dataset, fields in header_rows if fields is not None}
    if len(headers) < len(header_rows):
        raise ValueError("the files of a dataset must share one well-formed header")
    return headers


def infer_train_test_schema(lines: DataFrame) -> DataFrame:
    """Return each training column's train, test and common types, with missing value counts.

    Inference scans every well-formed line whose field count matches its header.
    """
    datasets = ("train", "test")
    headers = read_headers(lines, datasets)
    header = collection_literal(headers, "map<string,array<string>>")[col("dataset")]
    fields_df = (
        split_fields(lines.filter("line_no > 1 AND line != ''"))
        .filter(size("fields") == size(header))
        .selectExpr("dataset", "posexplode(fields) AS (slot, value)")
    )
    inferred_df = infer_field_types(fields_df, ["dataset", "slot"])
    column_stats_df = inferred_df.groupBy(header[col("slot")].alias("column_name")).agg(
        expr("map_from_entries(collect_list((dataset, (data_type, missing)))) AS seen")
    )

    train_columns = posexplode(
        collection_literal(headers.get("train", []), "array<string>")
    )
    columns_df = lines.sparkSession.range(1).select(
        train_columns.alias("position", "column_name")
    )
    types, missing_counts = [], []
    for dataset in datasets:
        has_column = col("column_name").isin(headers.get(dataset, []))
        stats = col("seen")[dataset]
        data_type = when(has_column, coalesce(stats["data_type"], lit("double")))
        types.append(data_type.alias(f"{dataset}_type"))
        missing_counts.append(
            when(has_column, zeroifnull(stats["missing"])).alias(f"{dataset}_missing")
        )
    observed_types = array_intersect(
        collection_literal(INFERRED_TYPES, "array<string>"), array(*types)
    )
    widest_type = try_element_at(observed_types, lit(-1)).alias("common_type")
    joined_df = columns_df.join(column_stats_df, "column_name", "left")
    return joined_df.select(
        "column_name", "position", *types, widest_type, *missing_counts
    )
