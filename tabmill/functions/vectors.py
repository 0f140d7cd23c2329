"""Column expressions for MLlib vectors.

Kept in a separate module because ``pyspark.ml`` is slow to import and Python workers never need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit

from tabmill.functions.columns import column, doubles_array


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Build a vector from non-null numeric columns. Unlike ``VectorAssembler``, any name works."""
    return array_to_vector(doubles_array(feature_cols))


def positive_probability(probabilities: str | Column) -> Column:
    """Extract the probability of class 1 from a vector of class probabilities."""
    return coalesce(get(vector_to_array(column(probabilities)), 1), lit(0.0))
