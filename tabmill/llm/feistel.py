"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from tabmill.llm.corpus import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network over arrays of mixed-radix digits.

    The two halves are the even and odd indices. Each round shifts one half, modulo its radices, by
    values derived via SHA-256 from the key, the tweak and the other half. The network therefore
    permutes exactly the given domain, with no cycle walking. Set ``backwards`` to invert it.
    """

    key: str = field(repr=False)
    tweak: str
    backwards: bool = False

    def __call__(self, digits: Column, radices: Column) -> Column:
        """Apply the cipher to ``digits``, which must match ``radices`` in length (ideally >= 2)."""
        rounds = range(NUM_ROUNDS)[:: -1 if self.backwards else 1]

        def apply_rounds(bound_radices: Column) -> Column:
            return aggregate(
                lit(list(rounds)),
                digits.cast("array<long>"),
                lambda state, round_index: self._step(
                    state, round_index, bound_radices
                ),
            )

        return let(radices, apply_rounds)

    def _step(self, state: Column, round_index: Column, radices: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, index: index % 2 != round_index % 2
        ).cast("string")
        key_material = lit(f"{len(self.key)}:{self.key}:{self.tweak}")
        round_digest = sha2(
            concat_ws(
                ":", key_material, round_index, radices.cast("string"), fixed_half
            ),
            256,
        )

        def shift_digit(digit: Column, index: Column, digest: Column) -> Column:
            shift = pmod(xxhash64(digest, index), radices[index])
            shifted = pmod(
                digit - shift if self.backwards else digit + shift, radices[index]
            )
            return when(index % 2 == round_index % 2, shifted).otherwise(digit)

        return let(
            round_digest,
            lambda digest: transform(
                state, lambda digit, i: shift_digit(digit, i, digest)
            ),
        )
