"""Categorical encoders. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    lit,
    map_from_arrays,
    when,
)

from tabmill.functions.columns import (
    column,
    collection_literal,
    columns_except,
    quote,
    select_columns,
)
from tabmill.operators.frequencies import frequencies
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import running_totals
from tabmill.operators.stages import Stage, declare_param
from tabmill.runtime import materialize

MAX_INDICATORS = 10_000
MAX_INLINE_CODES = 1_024

# Control characters would break a CSV header, and Spark expands ${...} inside SQL text.
_UNSAFE_NAME_PATTERN = re.compile(r"[\x00-\x1f]|\$(?=\{)")


def find_categories(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Return each column's sorted distinct values; raise if the total count exceeds ``limit``."""
    rows = (
        frequencies(df, columns, "STRING")
        .select("slot", "value")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(
            f"{', '.join(columns)}: more than {limit} categories cannot each have a column; "
            "use CenteredLabelEncoder instead"
        )
    return {
        c: sorted(value for slot, value in rows if slot == i)
        for i, c in enumerate(columns)
    }


def deduplicate_column_names(
    requested_names: Iterable[str], existing_names: Iterable[str] = ()
) -> list[str]:
    """Sanitize names and suffix duplicates with ``_2``, ``_3``, ..., ignoring case as Spark does."""
    used = {name.lower() for name in existing_names}
    names = []
    for raw_name in requested_names:
        name = base_name = _UNSAFE_NAME_PATTERN.sub("_", raw_name)
        suffix = 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


class Indicator(NamedTuple):
    """A one-hot column: ``feature`` is the raw ``<prefix>_<value>``, ``name`` its unique name."""

    source: str
    value: str
    feature: str
    name: str


class OneHotModel(Stage, Model):
    """Replaces categorical columns with 0/1 indicators; null and unseen values are all zeros."""

    sources = declare_param("sources", "the category columns")
    entries = declare_param("entries", "the fields of each indicator")

    @property
    def indicators(self) -> list[Indicator]:
        return [Indicator(*entry) for entry in self["entries"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_exprs = {
            entry.name: equal_null(expr(quote(entry.source)), lit(entry.value)).cast(
                "int"
            )
            for entry in self.indicators
        }
        encoded = dataset.withColumns(indicator_exprs)
        return select_columns(encoded, columns_except(encoded, self["sources"]))


class OneHotEncoder(Stage, Estimator):
    """Learns a named numeric indicator column for each value of each categorical column."""

    prefixes = declare_param(
        "prefixes", "each category column with the prefix of its indicators"
    )
    max_indicators = declare_param(
        "max_indicators", "the most columns that may be created"
    )
    defaults = {"max_indicators": MAX_INDICATORS}

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        prefixes = self["prefixes"]
        categories = find_categories(dataset, list(prefixes), self["max_indicators"])
        entries = [
            [c, v, f"{prefixes[c]}_{v}"]
            for c, values in categories.items()
            for v in values
        ]
        names = deduplicate_column_names(
            [feature for *_, feature in entries], dataset.columns
        )
        named_entries = [[*entry, name] for entry, name in zip(entries, names)]
        return OneHotModel(sources=list(prefixes), entries=named_entries)


class CenteredLabelModel(Stage, Model):
    """Replaces strings with label codes. Nulls are preserved; unseen values map to 0, the median.

    A small vocabulary is stored in ``codes`` and inlined in the query plan. A large one stays in
    the distributed ``code_table`` and is joined.
    """

    columns = declare_param("columns", "the coded columns")
    codes = declare_param(
        "codes", "each column's code per value, or null if they are in a table"
    )
    defaults = {"codes": None}
    code_table: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def apply_code(name: str, code: Column) -> Column:
            return when(column(name).isNotNull(), coalesce(code, lit(0.0)))

        def encode_inline(name: str, codes: dict[str, float]) -> Column:
            map_keys = collection_literal(list(codes), "array<string>")
            map_values = collection_literal(list(codes.values()), "array<double>")
            return apply_code(name, map_from_arrays(map_keys, map_values)[column(name)])

        if self["codes"] is not None:
            return dataset.withColumns(
                {c: encode_inline(c, codes) for c, codes in self["codes"].items()}
            )
        for slot, name in enumerate(self["columns"]):
            codes = self.code_table.filter(f"slot = {slot}")
            lookup = codes.selectExpr(f"value AS {quote(name)}", "code AS _code")
            joined = lookup_join(dataset, lookup, [name])
            dataset = joined.withColumn(name, apply_code(name, col("_code"))).drop(
                "_code"
            )
        return dataset

    def write(self) -> DefaultParamsWriter:
        return _CenteredLabelModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CenteredLabelModelReader(cls)


class _CenteredLabelModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance["codes"] is None:
            self.instance.code_table.write.parquet(f"{path}/codes")


class _CenteredLabelModelReader(DefaultParamsReader):
    def load(self, path: str) -> CenteredLabelModel:
        model = super().load(path)
        if model["codes"] is None:
            model.code_table = self.sparkSession.read.parquet(f"{path}/codes")
        return model


def _compute_centered_codes(value_counts: list[tuple[str, int]]) -> dict[str, float]:
    if not value_counts:
        return {}
    values, counts = zip(*sorted(value_counts))
    cum_counts = list(accumulate(counts))
    median = (
        bisect_right(cum_counts, (cum_counts[-1] - 1) // 2)
        + bisect_right(cum_counts, cum_counts[-1] // 2)
    ) / 2
    return {value: index - median for index, value in enumerate(values)}


def _build_centered_code_table(freq_df: DataFrame) -> DataFrame:
    cumulative = running_totals(
        freq_df, ["value"], {"kinds": lit(1), "rows": "frequency"}, ["slot"]
    )
    lower = "min(kinds_so_far) FILTER (WHERE rows_so_far > (rows_total - 1) DIV 2)"
    upper = "min(kinds_so_far) FILTER (WHERE rows_so_far > rows_total DIV 2)"
    medians = cumulative.groupBy("slot").agg(expr(f"({lower} + {upper}) / 2 AS median"))
    joined = cumulative.join(broadcast(medians), "slot")
    return joined.selectExpr("slot", "value", "kinds_so_far - median AS code")


class CenteredLabelEncoder(Stage, Estimator):
    """Learns label codes: each value's index in sorted order minus the median index across rows."""

    columns = declare_param("columns", "the text columns to code")
    max_inline = declare_param(
        "max_inline", "the most values that are held outside a table"
    )
    defaults = {"max_inline": MAX_INLINE_CODES}

    def _fit(self, dataset: DataFrame) -> CenteredLabelModel:
        columns = list(self["columns"])
        freq_df = frequencies(dataset, columns, "STRING")
        rows = freq_df.limit(self["max_inline"] + 1).collect() if columns else []
        if len(rows) > self["max_inline"]:
            model = CenteredLabelModel(columns=columns)
            model.code_table = materialize(
                _build_centered_code_table(materialize(freq_df))
            )
            return model
        codes = {
            name: _compute_centered_codes(
                [(row.value, row.frequency) for row in rows if row.slot == slot]
            )
            for slot, name in enumerate(columns)
        }
        return CenteredLabelModel(columns=columns, codes=codes)
