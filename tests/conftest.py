import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabmill.runtime import build_session
from tabmill.sources.reports import create_local_df
from tests.tables import sample_dir

# The columns of each table that are never null.
NON_NULL_COLUMNS = {
    "application_train": ["sk_id_curr", "target"],
    "application_test": ["sk_id_curr"],
    "bureau": ["sk_id_bureau"],
    "bureau_balance": ["received_at"],
    "houses": ["id", "sale_price"],
    "house_csv_lines": ["line_id", "dataset", "file_name", "line_no", "line"],
    "value_train": ["id", "target"],
    "value_test": ["id"],
}
HOT_KEYS = {
    "bureau": "sk_id_curr",
    "bureau_balance": "sk_id_bureau",
    "houses": "sale_price",
    "value_train": "target",
}
# Synthetic category values that are edge cases when used as column names.
EDGE_CASE_CATEGORIES = [
    "a.b`c",
    "A.B`C",
    " ",
    "${env:HOME}",
    "two\nlines",
    "it's \\ 🏠",
    "",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from NumPy columns, preserving NaN values."""
    return lambda **columns: spark.createDataFrame(pa.table(columns)).coalesce(3)


def _replace(table, column, mask, value):
    values = pc.if_else(mask, value, table[column])
    return table.set_column(table.column_names.index(column), column, values)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Copy the smallest sample, injecting nulls, duplicates, hot keys and edge-case categories."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(0)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
        if name.startswith("bureau"):
            rows = pa.concat_tables([rows, rows[::9]])
        rows = rows.take(rng.permutation(len(rows)))
        if name in HOT_KEYS:
            hot_key = rows[HOT_KEYS[name]].drop_null()[0]
            rows = _replace(
                rows, HOT_KEYS[name], rng.random(len(rows)) < 1 / 3, hot_key
            )
        if name == "bureau":
            edge_cases = pa.array(rng.choice(EDGE_CASE_CATEGORIES, len(rows)).tolist())
            rows = _replace(
                rows, "credit_type", rng.random(len(rows)) < 0.1, edge_cases
            )
        for column in rows.column_names[:: 9 if name.startswith("value") else 1]:
            if column not in non_null_columns:
                rows = _replace(rows, column, rng.random(len(rows)) < 0.015, None)
        pq.write_table(rows, data_dir / f"{name}.parquet")
    return str(data_dir)
