"""Encode texts as token IDs, packed into byte strings of little-endian uint32 values."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabmill.functions.arrays import to_list_array

ID_BYTES = 4
MAX_CACHE_BYTES = 32 * 1024 * 1024
WORDS_PER_CALL = 1_024

# Detects tokenizers where a word's IDs depend on whitespace, adjacent words or trailing punctuation.
_PROBE_TEXT = " A probe,  of the\tkind:\n\nit's. 12 34% ... New York!! ́e\x0b\x0cΣ <|endoftext|>.\r\n"
_TRAILING_PUNCTUATION = ".,;:!?*#$%&)\"'"
# Matches the UTF-8 bytes of a final ASCII letter or digit, or lowercase letter from U+00DF to U+00FF.
_STEM_END_PATTERN = r"(?:[0-9A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf])$"
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _to_binary_array(data: bytes | pa.Buffer, lengths: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: a stem and any trailing punctuation after a Latin letter or digit."""
    stems = pc.ascii_rtrim(words.view(pa.string()), _TRAILING_PUNCTUATION).view(
        pa.binary()
    )
    stems = pc.if_else(pc.match_substring_regex(stems, _STEM_END_PATTERN), stems, words)
    stem_lengths, word_lengths = (
        pc.binary_length(array).to_numpy() for array in (stems, words)
    )
    return _to_binary_array(
        words.buffers()[2],
        np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel(),
    )


class _CachedTokenizer:
    """A tokenizer with a per-word ID cache. When full, it evicts words not in the current batch."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _CACHE_SCHEMA.empty_table()
        self.ignores_case = self.encode(b"The Cat") == self.encode(b"the cat")

        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, text: bytes) -> bytes:
        decoded = [text.decode(errors="replace")]
        return pack_ids(
            self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)[0].ids
        )

    def encode_whole(self, texts: pa.Array) -> list[bytes]:
        return [self.encode(text.as_py()) for text in texts]

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        dict_encoded = pc.dictionary_encode(word_lists.flatten().view(pa.binary()))
        parts = _split_trailing_punctuation(dict_encoded.dictionary).view(pa.string())
        if self.ignores_case:
            parts = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)
        part_ids = self._look_up(parts.view(pa.binary()))
        word_ids = pc.binary_join(
            to_list_array(part_ids, np.full(len(dict_encoded.dictionary), 2)), b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, word_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        unique_words = pc.unique(words)
        cache_hits = self.known.filter(pc.is_in(self.known["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        new_entries = pa.Table.from_batches(
            self._learn(cache_misses), _CACHE_SCHEMA
        ).combine_chunks()
        is_full = self.known.nbytes > MAX_CACHE_BYTES
        self.known = pa.concat_tables(
            [cache_hits if is_full else self.known, new_entries]
        )
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield cache entries, batching alphabetic words and splitting on end-of-word tokens."""
        word_array = words.to_numpy(zero_copy_only=False)
        is_alpha = np.array(
            [word.decode(errors="replace").isalpha() for word in word_array], bool
        )
        alpha_words = word_array[is_alpha]
        fallback_words = list(word_array[~is_alpha])
        for start in range(0, len(alpha_words), WORDS_PER_CALL):
            batch = alpha_words[start : start + WORDS_PER_CALL]
            ids = self.encode(b" ".join(batch))
            word_ends = np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")])
            if len(word_ends) == len(batch):
                lengths = np.diff(word_ends, prepend=-1) * ID_BYTES
                yield pa.record_batch(
                    [batch, _to_binary_array(ids, lengths)], _CACHE_SCHEMA
                )
            else:
                fallback_words.extend(batch)
        yield pa.record_batch(
            [fallback_words, list(map(self.encode, fallback_words))], _CACHE_SCHEMA
        )


class Encoder:
    """Encodes texts using a ``tokenizers`` definition, with no added special tokens or truncation.

    Most words in a corpus repeat, so if the tokenizer discards whitespace and encodes words
    independently, each word is tokenized once per task and then served from a cache.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        tokenizer = _CachedTokenizer(definition)
        probe = pa.array([_PROBE_TEXT.encode()])
        self.by_word = tokenizer.encode_by_word(probe) == tokenizer.encode_whole(probe)

    @cached_property
    def _lexicon(self) -> _CachedTokenizer:
        return _CachedTokenizer(self.definition)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs for each text in an array of UTF-8 byte strings."""
        return (
            self._lexicon.encode_by_word if self.by_word else self._lexicon.encode_whole
        )(texts)
