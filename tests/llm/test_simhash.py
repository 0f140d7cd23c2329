import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tabmill.llm import components, simhash
from tabmill.llm.simhash import (
    SimHashSettings,
    fingerprint_to_hex,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.tables import collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    component_by_doc = {doc_id: {doc_id} for doc_id in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if (
                b not in component_by_doc[a]
                and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
            ):
                merged = component_by_doc[a] | component_by_doc[b]
                component_by_doc.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members)) for doc_id, members in component_by_doc.items()
    )


def test_fingerprints_and_groups_match_brute_force(documents):
    rows = [
        (i, f"{generate_text(i % 5, 400)} {generate_text(i, i % 7)}".title())
        for i in range(40)
    ] + EDGE_CASE_ROWS
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    result = find_near_duplicate_groups(documents(rows))
    assert result.count() == len(rows)
    hex_fingerprints = dict(
        result.select("doc_id", fingerprint_to_hex("fingerprint")).collect()
    )
    assert hex_fingerprints == {
        doc_id: f"{bits:016x}" for doc_id, bits in fingerprints.items()
    }
    del fingerprints[None]
    groups = collect_sorted_rows(result.select("doc_id", "component_id").distinct())
    assert groups == [(None, None), *reference_components(fingerprints, 4)]


@pytest.mark.parametrize("distance, tile_size", [(4, 512), (4, 6), (3, 20), (0, 512)])
def test_groups_match_brute_force_with_transitive_matches_and_skewed_buckets(
    documents, monkeypatch, distance, tile_size
):
    rng, fingerprints = random.Random(1), []
    for _ in range(6):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(25):
            flipped_bits = rng.sample(range(64), rng.choice([0, 3, 4, 4, 4, 4, 5]))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) << 44 for _ in range(150)]
    rng.shuffle(fingerprints)
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, shingle_words: int(text) - 2**63
    )
    docs = documents(enumerate(map(str, fingerprints)))
    result = find_near_duplicate_groups(docs, SimHashSettings(4, distance, tile_size))
    expected = reference_components(dict(enumerate(fingerprints)), distance)
    assert collect_sorted_rows(result.select("doc_id", "component_id")) == expected


def test_long_path_across_tasks_forms_single_component(table):
    path = random.Random(0).sample(range(300), 300)
    edges = table("node long, root long", [*zip(path, path[1:]), (500, 501), (7, 7)])
    node_roots = components.connected_components(edges, links_per_task=60)
    assert collect_sorted_rows(node_roots) == [(node, 0) for node in range(1, 300)] + [
        (501, 500)
    ]


def test_spanning_edges_are_computed_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    clique_edges = (np.array([[a] * a, range(a)], np.int64) for a in range(15))
    assert sum(map(len, components.spanning_edges(clique_edges))) == 14
    disjoint_edges = (np.array([[2 * i + 1], [2 * i]]) for i in range(100))
    assert list(map(len, components.spanning_edges(disjoint_edges))) == [41, 41, 18]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    docs = documents(
        [(9, generate_text(0)), (3, generate_text(0).upper()), *EDGE_CASE_ROWS]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        None,
        3,
        1001,
        1004,
        1005,
        1006,
        1007,
    ]
    assert drop_near_duplicates(documents([])).isEmpty()
