import numpy as np
import pytest

from tabmill.operators.census import _find_constant_candidates, compute_table_stats
from tabmill.operators.cleaning import (
    ConstantColumnDropper,
    SparseColumnDropper,
    drop_incomplete_rows,
    drop_sparse_rows,
    min_required_count,
)
from tabmill.operators.imputation import (
    MeanModeImputer,
    impute_by_class,
    impute_constant,
)
from tabmill.operators.preparation import clean_table, handle_missing_values
from tabmill.operators.reshaping import (
    align_columns,
    concat_columns,
    split_by_type,
    widen_to_common_types,
)
from tests.tables import collect_sorted_rows

NAN = float("nan")


def test_min_required_count_avoids_floating_point_error():
    assert min_required_count(0.8, 6) == 4
    assert min_required_count(0.29, 100) == 29


def test_sparse_column_dropper_keeps_columns_at_threshold(table):
    rows = [(1.0, 1.0, None)] * 3 + [(1.0, NAN, None)] + [(None, None, None)] * 2
    df = table("four double, three double, key int", rows)
    assert SparseColumnDropper(protected=["key"]).fit(df).transform(df).columns == [
        "four",
        "key",
    ]


def test_drops_constant_columns_and_keeps_all_null_columns(table):
    rows = [(7, 7.0, None, "a"), (7, NAN, None, "A"), (7, 7.0, None, None)]
    df = table("whole int, gappy double, empty int, text string", rows)
    assert ConstantColumnDropper().fit(df).transform(df).columns == ["empty", "text"]


def test_compute_table_stats_on_wide_table(frame):
    edge_cases = {
        "zeros": [0, 0, 0],
        "zero_and_gap": [0.0, NAN, -0.0],
        "zero_and_five": [0, 5, 5],
        "fives": [5, None, 5],
        "gaps": [NAN, NAN, NAN],
        "huge": [2**60, 2**60 + 1, 2**60],
        "text": ["x", "x", None],
    }
    df = frame(**edge_cases, **{f"c{i}": np.arange(3) for i in range(120)})
    stats = compute_table_stats(df, find_constants=True)
    assert stats.constants == {"zeros": 0, "zero_and_gap": 0, "fives": 5, "text": "x"}
    assert [stats.present[name] for name in edge_cases] == [3, 2, 3, 2, 0, 3, 2]


def test_row_filters_treat_nan_as_missing_and_empty_string_as_present(table):
    df = table(
        "id int, x double, y double, t string",
        [(1, 0.0, 0.0, ""), (2, NAN, 1.0, None), (3, NAN, None, None)],
    )
    assert collect_sorted_rows(drop_incomplete_rows(df).select("id")) == [(1,)]
    assert collect_sorted_rows(drop_sparse_rows(df).select("id")) == [(1,), (2,)]


def test_imputer_keeps_fractional_means_and_breaks_mode_ties_lexicographically(table):
    df = table(
        "id int, n int, t string, empty int",
        [(1, 1, "b", None), (2, 2, "a", None), (3, None, None, None)],
    )
    imputed_df = MeanModeImputer(protected=["id"]).fit(df).transform(df)
    assert collect_sorted_rows(imputed_df)[-1] == (3, 1.5, "a", None)
    assert collect_sorted_rows(impute_constant(df))[-1] == (3, -1, "-1", -1)


def test_impute_by_class_uses_only_values_from_same_class(table):
    rows = [(1, 0, 10.0, "x"), (2, 0, NAN, None), (3, 1, None, "y"), (4, 1, None, None)]
    imputed_df = impute_by_class(
        table("id int, y int, v double, t string", rows), "y", ["id"]
    )
    assert collect_sorted_rows(imputed_df) == [
        (1, 0, 10.0, "x"),
        (2, 0, 10.0, "x"),
        (3, 1, None, "y"),
        (4, 1, None, "y"),
    ]


def test_clean_table_puts_encoded_columns_last(table):
    rows = [
        ("b", 1, None),
        ("a", 2, None),
        ("c", 3, 1),
        ("c", None, None),
        ("c", 6, None),
    ]
    df = table("kind string, amount int, rare int", rows)
    assert collect_sorted_rows(clean_table(df)) == [
        (1, -0.5),
        (2, -1.5),
        (3, 0.5),
        (6, 0.5),
    ]
    assert collect_sorted_rows(clean_table(df, missing="impute"))[2:4] == [
        (3.0, 0.0),
        (3.0, 0.0),
    ]
    with pytest.raises(ValueError, match="action"):
        handle_missing_values(df, "ignore")


def test_tables_are_split_joined_aligned_and_widened_by_name(table):
    df = table("id int, t string, n smallint, flag boolean", [(1, "a", 2, True)])
    assert collect_sorted_rows(concat_columns(split_by_type(df, "id"), "id")) == [
        (1, 2, "a")
    ]
    with pytest.raises(ValueError, match="absent"):
        align_columns(df, ["n", "absent"])
    left, right = widen_to_common_types(df, table("n double, id bigint, t int", []))
    assert dict(left.dtypes) == dict(right.dtypes) | {"flag": "boolean"}
    assert right.dtypes == [("n", "double"), ("id", "bigint"), ("t", "string")]


def test_constant_detection_fully_scans_only_candidate_columns(spark):
    candidate_exprs = {
        "fixed": "'a'",
        "late_change": "IF(id = 4999, 1, 0)",
        "late_start": "IF(id < 4000, NULL, 7)",
        "with_nan": "IF(id % 2 = 0, double('NaN'), 2D)",
        "empty": "CAST(NULL AS INT)",
    }
    varying_exprs = {f"x{i}": f"id % {i + 2}" for i in range(40)} | {
        "text": "string(id)"
    }
    df = spark.range(5000).selectExpr(
        *[f"{sql} AS {c}" for c, sql in (varying_exprs | candidate_exprs).items()]
    )
    assert _find_constant_candidates(df, df.columns) == list(candidate_exprs)
    constants = compute_table_stats(df, find_constants=True).constants
    assert constants == {"fixed": "a", "late_start": 7, "with_nan": 2}
