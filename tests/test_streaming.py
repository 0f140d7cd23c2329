import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tabmill.plans.catalog import equivalent_sql
from tabmill.plans.houses import deliveries
from tabmill.sources import upserts
from tabmill.streaming.aggregates import build_upsert_writer
from tabmill.streaming.deliveries import run_available_now, replay_as_stream
from tests.tables import read_pandas, collect_sorted_rows, run_sql

COUNTS_SCHEMA = "k string, count bigint"


def test_upserts_are_idempotent_across_snapshots(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "CHANGES_BETWEEN_SNAPSHOTS", 1)
    target = upserts.UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["k"]
    )
    target.upsert(table(COUNTS_SCHEMA, [("a", 1), ("b", 1), (None, 5)]), 0)
    for version in (1, 2, 2, 1, 3):
        target.add(table(COUNTS_SCHEMA, [("a", 10), (None, 1)]), version)
    assert collect_sorted_rows(target.read()) == [(None, 8), ("a", 31), ("b", 1)]
    assert collect_sorted_rows(target.read(before=2)) == [
        (None, 6),
        ("a", 11),
        ("b", 1),
    ]
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = upserts.UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["k"]
    )
    target.upsert(table(COUNTS_SCHEMA, [("0", 1)]), 0)
    failing_df = spark.range(8).selectExpr(
        "string(id) AS k", "IF(id = 7, raise_error('stop'), 9L) AS count"
    )
    with pytest.raises(Exception, match="stop"):
        target.upsert(failing_df, 1)
    assert collect_sorted_rows(target.read()) == [("0", 1)]
    assert target.upsert(table(COUNTS_SCHEMA, [("0", 2)]), 1)
    assert collect_sorted_rows(target.read()) == [("0", 2)]


@pytest.mark.parametrize("stop_after_writing", [False, True])
def test_streaming_aggregation_is_exactly_once_after_restart(
    spark, tmp_path, stop_after_writing
):
    class FailingUpsertTable(upserts.UpsertTable):
        def upsert(self, df, version):
            if version == 0 or stop_after_writing:
                super().upsert(df, version)
            if version == 1:
                raise RuntimeError("stop")
            return True

    def run_stream(table_cls):
        df = spark.range(0, 90, 1, 1).selectExpr("IF(id < 70, 'a', 'b') AS k")
        counts = replay_as_stream(df, f"{tmp_path}/landing").groupBy("k").count()
        target = table_cls(spark, f"{tmp_path}/counts", counts.schema, ["k"])
        run_available_now(build_upsert_writer(counts, target, f"{tmp_path}/checkpoint"))
        return target

    with pytest.raises(StreamingQueryException):
        run_stream(FailingUpsertTable)
    target = run_stream(upserts.UpsertTable)
    assert target.latest_version() == 2
    assert collect_sorted_rows(target.read()) == [("a", 70), ("b", 20)]


def test_ingest_replays_uncommitted_batch_and_processes_new_files(
    spark, odd_dir, tmp_path
):
    deliveries.stream_csv_ingest(spark, odd_dir, str(tmp_path))
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    deliveries.read_house_lines(spark, odd_dir).write.mode("append").parquet(
        f"{tmp_path}/landing"
    )
    ingest_stats = (
        deliveries.stream_csv_ingest(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index("file_name")
    )

    lines = read_pandas(odd_dir, "house_csv_lines")
    assert (
        ingest_stats["line_count"].to_dict()
        == (2 * lines["file_name"].value_counts()).to_dict()
    )
    for count_col, job in (
        ("loaded_lines", deliveries.csv_load_train_test),
        ("rejected_lines", deliveries.csv_rejected_lines),
    ):
        assert ingest_stats[count_col].sum() == 2 * len(
            run_sql(equivalent_sql(job), odd_dir)
        )
