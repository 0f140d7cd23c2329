import datetime

import pytest

from tabmill.plans.houses import deliveries
from tabmill.sources import csv_lines
from tabmill.sources.csv_tables import load_train_test, read_csv, write_csv
from tabmill.sources.tables import read_table
from tests.tables import collect_sorted_rows

LAYOUT = csv_lines.CsvLayout(
    {"n": "bigint", "x": "double", "t": "string"},
    {"train": ["n", "x", "t"], "test": ["n", "t"]},
)
LINE_SCHEMA = (
    "line_id bigint, dataset string, file_name string, line_no int, line string"
)

# Synthetic edge-case and malformed lines, mapped to their parsed values or rejection reasons.
VALID_LINES = {
    '+7,.5e1,"a,""b"""': (7, 5.0, 'a,"b"'),
    '"-9223372036854775808",1., \\': (-(2**63), 1.0, " \\"),
    'NA,"n/a",""': (None, None, None),
    ",,na": (None, None, "na"),
    '1,2,"' + '"",🏠' * 40_000 + '"': (1, 2.0, '",🏠' * 40_000),
}
INVALID_LINES = {
    '1,2,"open': ("quoting", None),
    '1,2,a"b': ("quoting", None),
    '"1"2,3': ("quoting", None),
    "1,2": ("field_count", None),
    "x,2,3,4": ("field_count", None),
    " ": ("field_count", None),
    "9223372036854775808,x,t": ("type", "n"),
    "1.0,2,t": ("type", "n"),
    "١,2,t": ("type", "n"),
    "1,2 ,t": ("type", "x"),
    "1,1e999,t": ("type", "x"),
    "1,2d,t": ("type", "x"),
    "1,Infinity,t": ("type", "x"),
}


def _make_lines_df(table, **files):
    rows = [
        (name, f"{name}.csv", i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return table(LINE_SCHEMA, [(i, *row) for i, row in enumerate(rows)])


def test_each_line_is_skipped_loaded_or_rejected(table):
    lines_df = _make_lines_df(
        table, train=["n,x,t", "", *VALID_LINES, *INVALID_LINES], test=['"n",t', "3,z"]
    )
    classified_df = csv_lines.classify_lines(lines_df, LAYOUT)
    valid_rows = [
        row[2:]
        for row in collect_sorted_rows(csv_lines.get_valid_records(classified_df))
    ]
    assert valid_rows == [*VALID_LINES.values(), (3, None, "z")]
    rejected_rows = csv_lines.rejected_lines(classified_df).collect()
    assert {
        row.line: (row.reason, row.bad_column) for row in rejected_rows
    } == INVALID_LINES


def test_unexpected_header_fails_load(table):
    with pytest.raises(Exception, match="unexpected header in train.csv"):
        csv_lines.get_valid_records(
            csv_lines.classify_lines(_make_lines_df(table, train=["x,n,t"]), LAYOUT)
        ).collect()


def test_types_are_inferred_from_all_values_and_widened(table):
    lines_df = _make_lines_df(
        table, train=["a,b,c,d", "1,1,NA,5", "2,x,,6", "x,y"], test=["a,b,c", "1.5,2,3"]
    )
    assert collect_sorted_rows(csv_lines.infer_train_test_schema(lines_df)) == [
        ("a", 0, "bigint", "double", "double", 0, 0),
        ("b", 1, "string", "bigint", "string", 0, 0),
        ("c", 2, "double", "bigint", "double", 2, 0),
        ("d", 3, "bigint", None, "bigint", 0, None),
    ]


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    (tmp_path / "train_1.csv").write_text("".join(f"{i}\r\n" for i in range(1, 3001)))
    (tmp_path / "notes.csv").write_text("ignored\n")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    lines_df = csv_lines.read_lines(
        small_split_session, str(tmp_path), ["train", "test"]
    )
    assert collect_sorted_rows(lines_df.select("line_no", "dataset", "line")) == [
        (i, "train", str(i)) for i in range(1, 3001)
    ]


def test_house_loader_reads_csv_directory(spark, tmp_path):
    for dataset, price in (("train", ",9"), ("test", "")):
        header = ",".join(deliveries.LAYOUT.headers[dataset])
        (tmp_path / f"{dataset}.csv").write_text(
            f"{header}\n1,É,NA,2,1.0,3,a,b,c{price}\ncut,short\n", "utf-8"
        )
    loaded_df = deliveries.csv_load_train_test(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        loaded_df.select("dataset", "neighborhood", "sale_price")
    ) == [
        ("test", "É", None),
        ("train", "É", 9),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/line_counts"))[
        0
    ] == ("test", 3, 1, 1, 1)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_data(spark, table, tmp_path, single_file):
    strings = [
        " a ",
        'q"q',
        '"',
        "back\\",
        '\\"',
        "a,b\nc\n",
        "cr\r\nlf\r",
        "#hash",
        "\t",
        "🏠" * 30_000,
        None,
    ]
    timestamp = datetime.datetime(2024, 2, 29, 1, 2, 3, 456789)
    rows = [
        (text, 2**63 - 1 - i, (0.1 + 0.2) * 10.0 ** (30 * i), timestamp)
        for i, text in enumerate(strings)
    ]
    df = table("`t, x ` string, n bigint, `a.b` double, at timestamp_ntz", rows)
    path = str(tmp_path / "table")
    write_csv(df.union(df), path)
    write_csv(df, path, single_file)
    assert collect_sorted_rows(read_csv(spark, path)) == collect_sorted_rows(df)
    assert not single_file or len(list((tmp_path / "table").glob("*.csv"))) == 1


def test_verbatim_read_distinguishes_empty_strings_and_na_tokens_from_null(
    spark, table, tmp_path
):
    rows = [(1, "", None), (2, "NA", 0.5), (3, None, None), (4, "a\x00b", 1.0)]
    write_csv(table("id int, t string, x double", rows), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), verbatim=True)) == rows


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "train.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(table("n int", [(1,)]), str(tmp_path))
    assert (tmp_path / "train.csv").read_text() == "keep me"


def test_single_column_round_trip_preserves_null_rows(spark, table, tmp_path):
    write_csv(
        table("t string", [("NA",), ("",), (None,), ("x",)]), str(tmp_path / "table")
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "table"))) == [
        (None,)
    ] * 3 + [("x",)]


def test_infers_common_types_for_external_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        'Id,SalePrice,Note\r\n1,5,"a\nb"\r\n2,N/A,7\r\n'
    )
    (tmp_path / "test.csv").write_text("Id,SalePrice\n3,1.0\n")
    train_df, test_df = load_train_test(spark, str(tmp_path), multiline=True)
    assert train_df.dtypes == [*test_df.dtypes, ("Note", "string")]
    assert collect_sorted_rows(train_df) == [(1, 5.0, "a\nb"), (2, None, "7")]
    assert read_table(spark, str(tmp_path), "test").dtypes == [
        ("id", "bigint"),
        ("sale_price", "double"),
    ]
    with pytest.raises(ValueError, match="test lacks the required column.*target"):
        read_table(spark, str(tmp_path), "test", ["id", "target"])
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "absent")


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "t.csv").write_text(
        "id,n\n" + "".join(f"{i:06d},{i}\n" for i in range(300))
    )
    df = read_csv(small_split_session, str(tmp_path / "t.csv"), text_columns=["id"])
    assert df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(df) == [(f"{i:06d}", i) for i in range(300)]
