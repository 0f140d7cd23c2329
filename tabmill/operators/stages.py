"""Base class for pipeline stages that are fitted on one DataFrame and applied to others.

Stages are standard ``pyspark.ml`` estimators and transformers, so they can be chained, saved and
loaded in a ``Pipeline``. To implement one, inherit from :class:`Stage` and from ``Estimator`` or
``Model``, and declare parameters and fitted state with :func:`declare_param`.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabmill.functions.columns import columns_except, select_columns
from tabmill.operators.reshaping import align_columns


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage parameter; its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments and exposes them as ``stage["name"]``."""

    defaults: dict[str, Any] = {}

    def __init__(self, **values: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class DropColumns(Stage, Model):
    """Drops the listed columns, ignoring any that are absent."""

    columns = declare_param("columns", "names of the columns to remove")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_columns(dataset, columns_except(dataset, self["columns"]))


class SelectFeatures(Stage, Model):
    """Selects the key and label columns, if present, followed by the training features."""

    carried = declare_param("carried", "columns that are passed on where present")
    features = declare_param("features", "columns that must be present")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in self["carried"] if name in dataset.columns]
        return align_columns(dataset, passthrough_cols + self["features"])
