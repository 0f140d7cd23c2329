"""Replaces PII with keyed, format-preserving pseudonyms, without running Python on executors.

A value is replaced only if it passes validation for its PII type, such as a check digit or calendar
date check. Its pseudonym passes the same validation and depends only on the key and the value, so
equal values map to the same pseudonym across documents and runs without a shuffle or lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tabmill.functions.columns import column
from tabmill.llm.corpus import let
from tabmill.llm.feistel import FeistelCipher
from tabmill.llm.pii_formats import PII_FORMATS, PiiFormat

# A match cannot start or end inside a word or a dotted number, but a time may follow a date.
_START_BOUNDARY = r"(?<![\p{L}\d])(?<!\d\.)"
_END_BOUNDARY = r"(?:(?![\p{L}\d]|\.\d)|(?=T\d\d:))"


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], key: str, decrypt: bool
) -> Column:
    """Return a candidate's ``kind`` and output ``text``; ``kind`` is null if no format validates it."""

    def try_format(pii_format: PiiFormat) -> Column:
        def wrap_if_valid(new_value: Column) -> Column:
            replacement = struct(
                lit(pii_format.kind).alias("kind"), new_value.alias("text")
            )
            return when(new_value.isNotNull(), replacement)

        pseudonym = pii_format.pseudonym(
            value, FeistelCipher(key, pii_format.kind, decrypt)
        )
        return when(
            value.rlike(f"^(?:{pii_format.pattern})$"), let(pseudonym, wrap_if_valid)
        )

    unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("text"))
    return coalesce(*map(try_format, formats), unchanged)


def pseudonymize_text(
    text: str | Column,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    decrypt: bool = False,
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced ``kinds``, in text order.

    Text outside the replaced values is unchanged. Null text stays null and has no kinds.
    Set ``decrypt`` to restore the original values using the same key. The key is embedded in
    the query plan, so plans and event logs need the same protection as the key.
    """
    if not key:
        raise ValueError("the pseudonym key must not be empty")
    text = column(text)
    pattern = (
        _START_BOUNDARY
        + "(?:"
        + "|".join(dict.fromkeys(f.pattern for f in formats))
        + ")"
        + _END_BOUNDARY
    )
    matches = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)

    def apply_replacements(replacements: Column) -> Column:
        parts = zip_with(
            split(text, pattern), replacements.text, lambda a, b: concat_ws("", a, b)
        )
        new_text = when(size(replacements) > 0, array_join(parts, "")).otherwise(text)
        return struct(
            new_text.alias("text"), array_compact(replacements.kind).alias("kinds")
        )

    return let(
        transform(matches, lambda v: _build_replacement(v, formats, key, decrypt)),
        apply_replacements,
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize ``text`` in every row, treating duplicates alike and preserving other columns.

    Null and empty texts are unchanged, texts are never truncated, and empty input produces an
    empty result.
    """
    return docs.withColumn("text", pseudonymize_text("text", key, formats)["text"])
