"""64-bit token and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that spreads nearby values far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_tokens(tokens: Collection[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_ngrams(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram, ordered by start position."""
    num_ngrams = max(len(token_hashes) - n + 1, 0)
    ngram_hashes = token_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += token_hashes[offset : offset + num_ngrams]
    return ngram_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` for hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
