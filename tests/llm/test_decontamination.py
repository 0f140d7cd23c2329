import random

import pytest

from tabmill.llm import jobs
from tabmill.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_benchmark_items,
)
from tabmill.plans.catalog import equivalent_sql
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.tables import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = text.lower().replace(",", "").split()
    return set(zip(*(words[i:] for i in range(5))))


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_finds_all_matches_regardless_of_text_length(documents, table, threshold):
    rng = random.Random(0)
    items = [
        (i, generate_text(f"item{i}", num_words))
        for i, num_words in enumerate([5, 9, 14, 35, 36, 68, 300])
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].upper().split()
        passage = ", ".join(words[: round(len(words) * rng.uniform(0.4, 1.05))])
        docs.append(
            (doc_id, f"{generate_text(doc_id, rng.choice([0, 20, 3000]))}\n{passage}")
        )
    overlaps = [
        (doc_id, item_id, len(doc_shingles & shingles(item)), len(shingles(item)))
        for doc_id, doc_shingles in [(doc_id, shingles(text)) for doc_id, text in docs]
        for item_id, item in items
    ]
    expected = [row for row in overlaps if row[2] / row[3] >= threshold]
    settings = ContainmentSettings(threshold=threshold)
    matches = find_benchmark_items(documents(docs), table(ITEM_SCHEMA, items), settings)
    assert [row[:4] for row in collect_sorted_rows(matches)] == expected and 20 < len(
        expected
    ) < 150
    assert "Python" not in get_physical_plan(
        matches
    ) and "Arrow" not in get_physical_plan(matches)


def test_edge_case_rows_are_kept_unless_contaminated(documents, table):
    suffix = " ".join(EDGE_CASE_ROWS[4][1].split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, "too short"),
        (None, generate_text("twice")),
    ]
    docs = documents(EDGE_CASE_ROWS)
    benchmark = table(ITEM_SCHEMA, items)
    assert collect_sorted_rows(find_benchmark_items(docs, benchmark)) == [
        (1005, 1, 8, 8, 1)
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("NOT doc_id <=> 1005"))


def test_empty_tables(documents, table):
    assert find_benchmark_items(
        documents([]), table(ITEM_SCHEMA, [(1, generate_text(1))])
    ).isEmpty()
    assert find_benchmark_items(
        documents([(1, generate_text(1))]), table(ITEM_SCHEMA, [])
    ).isEmpty()


def test_job_matches_equivalent_sql(spark):
    data_dir = sample_dir("sf0.001")
    expected = run_sql(equivalent_sql(jobs.benchmark_leaks), data_dir)
    assert len(expected) > 0
    assert_same_table(jobs.benchmark_leaks(spark, data_dir).toArrow(), expected)
