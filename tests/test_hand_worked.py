"""Test jobs on small tables against manually computed results."""

import math
from datetime import datetime

import pytest

from tabmill.operators import sampling
from tabmill.operators.ordering import range_id_expr, with_position
from tabmill.plans.catalog import JOBS
from tests.tables import collect_sorted_rows

NAN = math.nan
BALANCE_SCHEMA = (
    "sk_id_bureau long, months_balance long, status string, received_at timestamp_ntz"
)
JANUARY = datetime(2024, 1, 5)
FEBRUARY = datetime(2024, 2, 5)
TABLES = {
    "application_train": (
        "sk_id_curr long, target int, kind string, income double, note string",
        [(1, 1, "b", 1.0, None), (2, 0, "b", NAN, None), (3, 0, "a", 3.0, "x")],
    ),
    "application_test": (
        "sk_id_curr long, kind string, income double, note string",
        [(4, "z", 2.0, "y"), (5, None, None, None), (6, "a", 5.0, None)],
    ),
    "bureau": (
        "sk_id_curr long, sk_id_bureau long, credit_active string, credit_currency string, "
        "credit_type string, amount double",
        [
            (1, 10, "on", "eur", "car", 1.0),
            (1, 10, "on", "eur", "car", 1.0),
            (2, 10, "on", "eur", "car", 4.0),
            (9, 11, "off", "eur", "car", NAN),
            (None, 12, "off", "eur", "car", None),
        ],
    ),
    "bureau_balance": (
        BALANCE_SCHEMA,
        [
            (10, 0, "C", JANUARY),
            (10, -1, "C", FEBRUARY),
            (10, None, "c", FEBRUARY),
            (99, 0, "X", JANUARY),
            (None, 0, "C", JANUARY),
        ],
    ),
    "houses": (
        "id long, neighborhood string, heating_qc string, exter_qual string, gr_liv_area long, "
        "bsmt_full_bath long, garage_area long, sale_price long",
        [(i, "n", "Ex", None, 100, 0, 0, 100) for i in range(9)]
        + [(9, "n", "Gd", "TA", 200, 1, None, 900)],
    ),
    "value_train": (
        "id string, target double, fa long, fb double, fc long",
        [("01", math.e - 1, 7, 0.0, 0), ("02", math.e**2 - 1, 7, 2.5, 3)],
    ),
    "value_test": (
        "id string, fc double, fa double, fb double",
        [("03", 4.0, 1.0, None)],
    ),
}


def write_tables(table, data_dir, with_rows=True):
    for name, (schema, rows) in TABLES.items():
        df = table(schema, rows if with_rows else [])
        df.coalesce(3).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def run(spark, table, tmp_path_factory):
    data_dir = write_tables(table, tmp_path_factory.mktemp("tiny"))
    return lambda job, condition="true": collect_sorted_rows(
        JOBS[job](spark, data_dir).filter(condition)
    )


def test_status_counts_include_zeros(run):
    assert run("balance_status_counts", "sk_id_bureau = 10") == [
        (10, "C", 2),
        (10, "X", 0),
        (10, "c", 0),
    ]


def test_credits_are_split_by_known_defaulter_status(run):
    assert [row[:2] for row in run("defaulter_credits")] == [(1, 10), (1, 10)]
    assert [row[:2] for row in run("non_defaulter_credits")] == [
        (None, 12),
        (2, 10),
        (9, 11),
    ]


def test_join_coverage(run):
    assert run("rollup_join_coverage") == [
        ("applicant_to_credit", 6, 0, 2, 4, 1),
        ("balance_to_credit", 5, 1, 3, 1, 3),
        ("credit_to_applicant", 5, 1, 3, 1, 2),
        ("credit_to_balance", 5, 0, 3, 2, 3),
    ]


def test_batch_and_stream_profiles(run):
    std = pytest.approx(math.sqrt(3))
    assert run("profile_credit_tables", "column_name IN ('amount', 'status')") == [
        ("bureau", "amount", 5, "float", 5, 3, True, 2, std, 1, 1, 1, 2.5, 4),
        ("bureau_balance", "status", 2, "text", 5, 5, False, *[None] * 7),
    ]
    assert run("stream_column_profile") == [("amount", 3, 2, 2, std, 1, 4)]


def test_missing_report_and_value_counts(run):
    assert run("missing_report") == [("income", 1, 0), ("note", 2, 1)]
    assert run("value_counts") == [
        ("kind", "a", 1, 1),
        ("kind", "b", 2, 0),
        ("note", "x", 1, 0),
    ]


def test_scoring_set_is_imputed_and_encoded_from_its_own_values(run):
    assert run("prepare_scoring_set") == [
        (4, "income", 2),
        (4, "kind", 1),
        (5, "income", 3.5),
        (5, "kind", 0),
        (6, "income", 5),
        (6, "kind", 0),
    ]


def test_vectors_are_aligned_by_name_and_exclude_constant_features(run):
    assert run("feature_label_vectors") == [
        ("test", "03", None, 2, [1], [4]),
        ("train", "01", pytest.approx(1), 2, [], []),
        ("train", "02", pytest.approx(2), 2, [0, 1], [2.5, 3]),
    ]


def test_scatter_bins_and_three_sigma_outlier_removal(run):
    assert run("scatter_cells", "y_column = 'sale_price'") == [
        ("exter_qual", "sale_price", "TA", "25", 1),
        ("garage_area", "sale_price", "25", "25", 9),
        ("heating_qc", "sale_price", "Ex", "0", 9),
        ("heating_qc", "sale_price", "Gd", "49", 1),
    ]
    assert run("scatter_outlier_effect") == [(0, 0, 9, 9), (49, 49, 1, 0)]


def test_house_profile(run):
    assert run("house_profile_report", "position IN (1, 3, 4, 5)") == [
        ("bsmt_full_bath", 5, "numeric", 0, 2, 9, "correlated", [0] * 5, None),
        ("exter_qual", 3, "text", 9, 1, 1, "constant", None, [None] * 5),
        ("gr_liv_area", 4, "numeric", 0, 2, 9, "ok", [100] * 5, None),
        ("neighborhood", 1, "text", 0, 1, 10, "constant", None, ["n"] * 5),
    ]


def test_jobs_return_expected_rows_for_empty_tables(spark, table, tmp_path):
    data_dir = write_tables(table, tmp_path, with_rows=False)
    assert collect_sorted_rows(JOBS["shapiro_wilk"](spark, data_dir)) == [
        ("table", "all", 0, None, None)
    ]
    assert collect_sorted_rows(JOBS["stream_column_profile"](spark, data_dir)) == [
        ("amount", 0, 0, *[None] * 4)
    ]
    pairs = collect_sorted_rows(JOBS["spearman_matrix_with_gaps"](spark, data_dir))
    assert len(pairs) == 16 and {row[2:] for row in pairs} == {(0, None)}
    assert {
        row[6]
        for row in collect_sorted_rows(JOBS["house_profile_report"](spark, data_dir))
    } == {"empty"}
    assert JOBS["applicant_status_upsert"](spark, data_dir).isEmpty()
    assert JOBS["undersampled_pca"](spark, data_dir).isEmpty()


def test_upsert_handles_month_split_across_batches(spark, table, tmp_path):
    table(*TABLES["bureau"]).write.parquet(f"{tmp_path}/bureau.parquet")

    def append_and_upsert(*records):
        rows = [
            (10, 0, status, datetime(2024, month, day))
            for status, month, day in records
        ]
        table(BALANCE_SCHEMA, rows).write.mode("append").parquet(
            f"{tmp_path}/bureau_balance.parquet"
        )
        counts_df = JOBS["applicant_status_upsert"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return [
            row[1:] for row in collect_sorted_rows(counts_df.filter("sk_id_curr = 1"))
        ]

    assert append_and_upsert(("C", 1, 9), ("C", 2, 3)) == [("C", 1, 2, "updated")]
    full_month_counts = [("C", 1, 3, "updated"), ("X", 0, 1, "inserted")]
    assert append_and_upsert(("C", 2, 20), ("X", 2, 1)) == full_month_counts
    versions = set((tmp_path / "out/status_counts").iterdir())
    assert append_and_upsert() == full_month_counts
    assert set((tmp_path / "out/status_counts").iterdir()) == versions
    assert append_and_upsert(("X", 2, 29), ("C", 4, 1)) == [
        ("C", 3, 4, "updated"),
        ("X", 2, 2, "unchanged"),
    ]


def test_stream_reads_directory_in_place_and_picks_up_new_files(spark, table, tmp_path):
    source = f"{tmp_path}/bureau_balance.parquet"
    job = JOBS["stream_balance_status_counts"]
    table(*TABLES["bureau_balance"]).repartitionByRange(3, "status").write.parquet(
        source
    )
    assert collect_sorted_rows(job(spark, str(tmp_path), f"{tmp_path}/out"))[0] == (
        10,
        "C",
        2,
        0,
    )
    table(BALANCE_SCHEMA, [(10, 1, "C", FEBRUARY)]).write.mode("append").parquet(source)
    assert collect_sorted_rows(job(spark, str(tmp_path), f"{tmp_path}/out"))[0] == (
        10,
        "C",
        3,
        1,
    )
    assert not (tmp_path / "out/landing").exists()
    assert list((tmp_path / "out/checkpoint/state").rglob("*.zip"))


def test_long_strings_sort_correctly_with_truncated_range_boundaries(spark):
    notes_df = spark.range(200).selectExpr(
        "id", "repeat(string(id % 3), 5000) || (900 - id) AS note"
    )
    assert len(str(range_id_expr(notes_df, ["note"]))) < 20_000
    expected = sorted(range(200), key=lambda i: (i % 3, -i))
    assert [
        row[0]
        for row in collect_sorted_rows(with_position(notes_df, ["note"]), "position")
    ] == expected


def test_fold_assignment_is_unchanged_when_buckets_are_subdivided(spark, monkeypatch):
    keys_df = spark.range(20_000)
    expected = collect_sorted_rows(
        sampling.assign_shuffled_folds(keys_df, "id", 3, seed=1)
    )
    monkeypatch.setattr(sampling, "RANKED_ROWS", 1)
    assert (
        collect_sorted_rows(sampling.assign_shuffled_folds(keys_df, "id", 3, seed=1))
        == expected
    )
