import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tabmill.operators.joins import apply_in_slices, fits_size_limit, lookup_join
from tabmill.operators.rollup import category_counts, roll_up, sum_by_key
from tabmill.streaming.deliveries import run_available_now, replay_as_stream
from tests.tables import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE WHEN id < 2000 THEN 7 WHEN id < 2500 THEN NULL ELSE int(id DIV 2) END AS k"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, facts, how):
    lookup = spark.range(0, 3000, 7).selectExpr("id AS k", "string(id) AS name")
    joined = lookup_join(facts, lookup, ["k"], how, broadcast_bytes=0)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "k", how).select(*joined.columns)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_above_broadcast_threshold(
    spark, facts, how, monkeypatch
):
    monkeypatch.setattr("tabmill.operators.joins.BROADCAST_BYTES", 0)
    lookup = spark.range(0, 3000, 7).selectExpr("id AS k", "string(id) AS name")
    joined = lookup_join(facts, lookup, ["k"], how, broadcast_bytes=0)
    assert "salt_" in get_physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "k", how).select(*joined.columns)
    )


def test_salted_stream_static_join_matches_batch_join(spark, facts, tmp_path):
    lookup = spark.range(0, 3000, 7).selectExpr("id AS k", "string(id) AS name")
    joined = lookup_join(
        replay_as_stream(facts, f"{tmp_path}/landing"), lookup, ["k"], broadcast_bytes=0
    )
    run_available_now(
        joined.writeStream.options(
            path=f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
        )
    )
    expected = facts.join(lookup, "k", "left").select(*joined.columns)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(expected)


def test_fits_size_limit_counts_string_bytes(table):
    notes = table("k int, note string", [(1, "é" * 5000), (2, None)])
    assert fits_size_limit(notes, 11_000) and not fits_size_limit(notes, 10_000)


def test_apply_in_slices_bounds_slice_size_for_hot_key(spark, facts):
    def count_rows(work_slice, shared_rows):
        return pa.table({"work": [len(work_slice)], "shared": [len(shared_rows)]})

    hot_key_df = facts.where("k = 7")
    shared_df = spark.range(3).selectExpr("7 AS k")
    sizes = apply_in_slices(
        hot_key_df,
        shared_df,
        "k",
        xxhash64("id"),
        250,
        count_rows,
        "work long, shared long",
    )
    sizes = sizes.toPandas()
    assert sizes["work"].sum() == 2000 and sizes["work"].max() < 350
    assert set(sizes["shared"]) == {3}


def test_sum_by_key_drops_null_keys_and_defaults_to_zero(table):
    df = table("k int, v double", [(1, None), (1, float("nan")), (None, 1.0)])
    assert collect_sorted_rows(sum_by_key(df, ["k"])) == [(1, 0.0)]


@pytest.mark.parametrize("size", [0, 3, 10_001])
def test_category_counts_include_zeros_for_any_vocabulary_size(spark, table, size):
    reports = table(
        "k int, status string", [(1, "0"), (1, "0"), (1, "2"), (2, None), (None, "1")]
    )
    vocabulary = spark.range(size).selectExpr("string(id) AS status")
    nonzero_counts = {(1, "0"): 2, (1, "2"): 1}
    expected = [
        (k, s, nonzero_counts.get((k, s), 0))
        for k in (1, 2)
        for s in map(str, range(size))
    ]
    counts = category_counts(reports, "k", "status", vocabulary, "n")
    assert counts.dtypes == [("k", "int"), ("status", "string"), ("n", "bigint")]
    assert collect_sorted_rows(counts) == sorted(expected)


def test_roll_up_counts_grandchildren_once_per_entity(table):
    children = table(
        "entity int, child int, amount int",
        [(1, 10, 5), (1, 10, 5), (1, 11, 7), (2, 20, 3), (4, 10, 1)],
    )
    grandchildren = table(
        "child int, reports int", [(10, 1), (10, 1), (11, 1), (99, 1), (None, 1)]
    )
    assert collect_sorted_rows(roll_up(children, grandchildren, "entity", "child")) == [
        (1, 17, 3),
        (2, 3, 0),
        (4, 1, 2),
    ]
