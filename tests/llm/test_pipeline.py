import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.tables import read_pandas, sample_dir


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).toPandas()
    docs, labels = (read_pandas(data_dir, name) for name in ("documents", "labels"))
    stages = [
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes.equals(docs.dtypes) for stage in stages)
    quality_filtered, deduplicated, decontaminated, pii_masked = stages
    ids = [set(stage["doc_id"]) for stage in (docs, *stages, pieces)]
    assert ids[0] > ids[1] > ids[2] > ids[3] == ids[4] == ids[5]

    assert (
        labels["doc_id"].isin(quality_filtered["doc_id"]) == labels["quality"]
    ).mean() > 0.98
    assert not quality_filtered["text"].is_unique and deduplicated["text"].is_unique
    benchmark_pattern = "|".join(
        map(re.escape, read_pandas(data_dir, "benchmark")["text"])
    )
    is_contaminated = deduplicated["text"].str.contains(benchmark_pattern)
    assert ids[3] == set(deduplicated["doc_id"][~is_contaminated])
    emails_before, emails_after = (
        set(re.findall(r"\S+@\S+", " ".join(s["text"])))
        for s in (decontaminated, pii_masked)
    )
    assert (
        len(emails_before) == len(emails_after) > 0 and not emails_before & emails_after
    )


@pytest.mark.parametrize(
    "rows, kept", [(EDGE_CASE_ROWS, {None, 1001, 1004, 1005, 1006, 1007}), ([], set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_table(
    spark, documents, table, tmp_path, rows, kept
):
    tables = {
        "documents": documents(rows),
        "labels": table(
            "doc_id long, quality int", [(doc_id, 1) for doc_id, _ in rows]
        ),
        "benchmark": table("item_id long, text string", [(1, None)]),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert {row.doc_id for row in pieces.collect()} == kept
    assert (
        spark.read.parquet(f"{tmp_path}/out/pii").columns == tables["documents"].columns
    )
