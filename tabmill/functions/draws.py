"""Deterministic random values derived from a seed, a namespace and a row key.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tabmill.functions.columns import column

_DOUBLE_BITS = 53


def random_bits(seed: int, namespace: str, *key: str | Column) -> Column:
    """Return 64 pseudorandom bits. Different namespaces produce independent values."""
    return xxhash64(lit(f"{seed}:{namespace}"), *map(column, key))


def random_uniform(seed: int, namespace: str, *key: str | Column) -> Column:
    """Return a uniform random value in [0, 1)."""
    bits = shiftrightunsigned(random_bits(seed, namespace, *key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_index(
    size: int | Column, seed: int, namespace: str, *key: str | Column
) -> Column:
    """Return a uniform random integer from 0 to ``size - 1``, inclusive."""
    return pmod(random_bits(seed, namespace, *key), lit(size))


def mix_bits(bits: np.ndarray | int, salt: np.ndarray | int) -> np.ndarray:
    """Derive new random bits for each ``(bits, salt)`` pair inside a task, using SplitMix64."""
    bits, salt = (np.atleast_1d(x).astype(np.uint64) for x in (bits, salt))
    mixed = bits + (salt + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to uniform values in [0, 1)."""
    return (bits >> 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
