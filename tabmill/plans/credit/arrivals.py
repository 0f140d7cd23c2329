"""Streaming jobs for the credit tables.

Each job streams from its source table's directory or, if the table is not a directory of multiple
Parquet files, from a copy in ``<output_dir>/landing``. Rerunning with the same ``output_dir``
resumes from the checkpoint and processes any new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabmill.functions.columns import numeric_columns
from tabmill.models.boosting import fit_booster
from tabmill.models.settings import BoostingSettings
from tabmill.models.shards import build_training_set
from tabmill.operators.preparation import build_training_matrix
from tabmill.operators.rollup import drop_null_keys
from tabmill.plans.credit import tables
from tabmill.plans.credit.tables import APPLICANT, CREDIT, MONTH, SEED, STATUS, TARGET
from tabmill.sources.reports import Outputs, create_local_df
from tabmill.sources.upserts import UpsertTable
from tabmill.streaming.aggregates import build_upsert_writer, running_profile
from tabmill.streaming.deliveries import (
    run_available_now,
    run_available_now_with_rocksdb,
    replay_as_stream,
)
from tabmill.streaming.scoring import Scorer

APPLICATION_MODEL = BoostingSettings(
    trees=150,
    max_depth=4,
    learning_rate=0.1,
    row_share=0.6,
    positive_weight=12,
    seed=SEED,
)


def stream_balance_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the report count and latest month for each credit and status."""
    outputs = Outputs(spark, output_dir, "stream_balance_status_counts")
    source = f"{data_dir}/bureau_balance.parquet"
    reports = replay_as_stream(
        tables.read_balances(spark, data_dir), outputs.path("landing"), source
    )
    counts = (
        drop_null_keys(reports, [CREDIT, MONTH, STATUS])
        .groupBy(CREDIT, STATUS)
        .agg(count("*").alias("reports"), F.max(MONTH).alias("latest_month"))
    )
    sink = UpsertTable(
        spark, outputs.path("status_counts"), counts.schema, [CREDIT, STATUS]
    )
    run_available_now_with_rocksdb(
        spark, build_upsert_writer(counts, sink, outputs.path("checkpoint"))
    )
    return sink.read()


def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert missing counts and statistics for the numeric credit report columns."""
    outputs = Outputs(spark, output_dir, "stream_column_profile")
    source = f"{data_dir}/bureau.parquet"
    reports = replay_as_stream(
        tables.read_credits(spark, data_dir), outputs.path("landing"), source
    )
    columns = numeric_columns(reports, [APPLICANT, CREDIT])
    profile = running_profile(reports, columns)
    sink = UpsertTable(spark, outputs.path("profile"), profile.schema, ["column_name"])
    run_available_now(build_upsert_writer(profile, sink, outputs.path("checkpoint")))
    column_names_df = create_local_df(spark, zip(columns), "column_name string")
    count_cols = ["value_count", "missing_count"]
    return column_names_df.join(sink.read(), "column_name", "left").fillna(
        0, count_cols
    )


def _train(
    data_dir: str, outputs: Outputs, scoring_df: DataFrame, settings: BoostingSettings
) -> None:
    """Train the model, write its batch scores and save it.

    Scores are written first, so a saved model always has batch scores from before serialization.
    """
    matrix = build_training_matrix(
        tables.read_applications(outputs.spark, data_dir), APPLICANT, TARGET
    )
    booster = fit_booster(
        build_training_set(matrix.table, APPLICANT, TARGET, matrix.features), settings
    )
    scorer = Scorer(matrix.scoring_preparation(), booster)
    outputs.write(
        "batch_scores", scorer.score(scoring_df, APPLICANT, "batch_probability")
    )
    scorer.save(outputs.spark, outputs.path("model"))


def stream_default_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = APPLICATION_MODEL,
) -> DataFrame:
    """Score a stream of applications with a saved model, and join the same model's batch scores.

    Batch scores are computed at training time, so they are null for later applications.
    """
    outputs = Outputs(spark, output_dir, "stream_default_scoring")
    scoring_df = tables.read_new_applications(spark, data_dir)
    if not Scorer.is_saved(spark, outputs.path("model")):
        _train(data_dir, outputs, scoring_df, settings)

    scorer = Scorer.load(spark, outputs.path("model"))
    stream_df = replay_as_stream(
        scoring_df, outputs.path("landing"), f"{data_dir}/application_test.parquet"
    )
    run_available_now(
        scorer.score_stream(
            stream_df, APPLICANT, outputs.path("scores"), outputs.path("checkpoint")
        )
    )
    batch_scores = spark.read.parquet(outputs.path("batch_scores"))
    return spark.read.parquet(outputs.path("scores")).join(
        batch_scores, APPLICANT, "left"
    )
