from collections import Counter
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabmill.llm import jobs
from tabmill.llm.packing import (
    SEQUENCES_PER_GROUP,
    PackingSettings,
    assemble_sequences,
    partition_by_differencing,
    pack_windows,
    pack_documents,
)
from tabmill.llm.tokenizing import Encoder, pack_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_binary_array,
    generate_text,
    tokenizer_path,
)
from tests.tables import collect_sorted_rows, sample_dir

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TOKENIZERS = [Tokenizer.from_file(tokenizer_path(name)) for name in TOKENIZER_FILES]
ENCODERS = [
    Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for name in TOKENIZER_FILES
]
EDGE_CASE_FRAGMENTS = [
    *"aB9ß÷'stİΣé…. ,!\n\t\x0b\x1c\x85 ́ ",
    "<|endoftext|>",
    "'ll",
    "the",
]


def test_differencing_matches_known_partitions():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        11,
        11,
        8,
    ]
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_item_is_packed_once_within_window_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert [encoder.by_word for encoder in ENCODERS] == [True, False]
    for encode, tokenizer in zip(ENCODERS, TOKENIZERS):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode(to_binary_array(texts)) == [
            pack_ids(encoding.ids) for encoding in expected
        ]


def test_documents_round_trip_through_packed_sequences(documents):
    rows = [(i, generate_text(i, i)) for i in range(120)] + EDGE_CASE_ROWS
    packing_settings = PackingSettings(capacity=256, group_bytes=100_000)
    packed = pack_documents(documents(rows), tokenizer_path(), packing_settings)
    pieces = packed.collect()
    encode = TOKENIZERS[0].encode
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 256).collect()
    }
    token_ids = {
        i: encode(text or "", add_special_tokens=False).ids + [2] for i, text in rows
    }
    position_counts = Counter(
        (p.doc_id, p.start + i) for p in pieces for i in range(p.length)
    )
    assert position_counts == Counter(
        (i, position) for i, _ in rows for position in range(len(token_ids[i]))
    )
    for piece in pieces:
        stored_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ]
        assert (
            stored_ids[: piece.length].tolist()
            == token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    assert sum(row.tokens for row in sequences.values()) == sum(
        len(token_ids[i]) for i, _ in rows
    )
    assert {
        len(row.ids) for row in sequences.values() if row.tokens.bit_count() > 1
    } == {1024}
    shuffled = pack_documents(
        documents(rows[::-1]).repartition(5), tokenizer_path(), packing_settings
    )
    assert collect_sorted_rows(shuffled) == collect_sorted_rows(packed)


def test_documents_are_split_further_only_to_reduce_padding(documents):
    over_half_capacity_docs = documents([(i, "a " * 139) for i in range(20)])

    def count_pieces_and_sequences(max_padding):
        packing_settings = PackingSettings(capacity=256, max_padding=max_padding)
        pieces = pack_documents(
            over_half_capacity_docs, tokenizer_path(), packing_settings
        ).toPandas()
        return len(pieces), pieces["sequence_id"].nunique()

    assert count_pieces_and_sequences(1) == (20, 20) and count_pieces_and_sequences(
        0.02
    ) == (40, 11)


def test_duplicate_rows_are_distributed_across_groups_without_splitting(documents):
    rows = [(None, "a b")] * 5000 + [(7, None)] * 1000 + [(7, "a"), (8, "a b")]
    packing_settings = PackingSettings(capacity=64, group_bytes=30_000, max_padding=1)
    pieces = pack_documents(
        documents(rows), tokenizer_path(), packing_settings
    ).collect()
    length_counts = Counter((piece.doc_id, piece.length) for piece in pieces)
    assert length_counts == {(None, 3): 5000, (7, 1): 1000, (7, 2): 1, (8, 3): 1}
    assert (
        max(Counter(p.sequence_id // SEQUENCES_PER_GROUP for p in pieces).values())
        < 400
    )


def test_handles_empty_table_and_single_null_text(documents):
    assert pack_documents(documents([]), tokenizer_path()).isEmpty()
    sequences = assemble_sequences(
        pack_documents(documents([(1, None)]), tokenizer_path())
    )
    assert collect_sorted_rows(sequences) == [(0, 1, [0], pack_ids([2]))]


def test_sample_data_has_low_padding_overhead(spark):
    pieces = jobs.packed_pieces(spark, sample_dir("sf0.01")).toPandas()
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.98 * 4096
