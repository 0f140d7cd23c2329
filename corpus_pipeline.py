"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
other input tables. All stages except the last preserve their input columns. Null text is treated
as empty, and empty DataFrames pass through; see each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabmill import cli
from tabmill.llm import jobs
from tabmill.llm.decontamination import drop_contaminated
from tabmill.llm.pii import pseudonymize
from tabmill.llm.simhash import drop_near_duplicates
from tabmill.sources.reports import Outputs
from tabmill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold."""
    return docs.filter(
        jobs.train_quality_model(docs, sf_dir).score() >= jobs.SCORE_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_benchmark_items(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if the column is present."""
    pseudonymized = pseudonymize(docs, jobs.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to its own subdirectory."""
    outputs = Outputs(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
