import pandas as pd

from tabmill import cli
from tabmill.plans.credit import history
from tabmill.runtime import materialize, new_scratch_path, get_shared_dir
from tests.tables import get_physical_plan, sample_dir


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark).rstrip("/") in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "job").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(history.defaulters(spark, sample_dir("sf0.001")))
    assert (
        "EqualTo(target,1)" in plan and "struct<sk_id_curr:bigint,target:int>" in plan
    )


def test_cli_runs_job_and_writes_result(spark, tmp_path):
    cli.main(
        [
            "drop_sparse_columns",
            "--input",
            sample_dir("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    result = pd.read_parquet(tmp_path / "result")
    retained_columns = result["column_name"][result["kept"]].tolist()
    assert list(pd.read_parquet(tmp_path / "applications")) == retained_columns
