import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from tabmill.operators.ordering import (
    forward_fill,
    range_id_expr,
    running_totals,
    with_position,
)
from tests.tables import get_physical_plan, collect_sorted_rows

NAN = float("nan")


def test_running_totals_match_pandas_groupby(frame):
    rng = np.random.default_rng(1)
    df = frame(
        id=np.arange(3000),
        group=rng.choice(["hot", "hot", "b", "c", None], 3000).tolist(),
        value=rng.integers(0, 5, 3000),
    )
    result = running_totals(
        df, [-col("value"), "id"], {"amount": "value"}, ["group"]
    ).toPandas()
    result = result.sort_values(["value", "id"], ascending=[False, True])
    grouped = result.groupby("group", dropna=False)["value"]
    assert result["amount_so_far"].tolist() == grouped.cumsum().tolist()
    assert result["amount_total"].tolist() == grouped.transform("sum").tolist()


def test_range_partitions_stay_balanced_with_skewed_values(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id < 10000, 7, id) AS value")
    sizes = df.groupBy(range_id_expr(df, ["value", "id"])).count().toPandas()["count"]
    assert sizes.max() < 30_000 / 10


def test_range_assignment_avoids_interpreted_lambda_functions(spark):
    indexed = with_position(spark.range(5000), [-col("id")])
    assert "lambdafunction" not in get_physical_plan(indexed)
    assert indexed.where("position = 4999 - id").count() == 5000


def test_with_position_orders_by_code_point_and_avoids_single_partition(table):
    indexed = with_position(
        table("name string", [("b",), ("É",), ("B",), ("",)]), ["name"], size_as="n"
    )
    assert collect_sorted_rows(indexed, "position") == [
        ("", 0, 4),
        ("B", 1, 4),
        ("b", 2, 4),
        ("É", 3, 4),
    ]
    assert "SinglePartition" not in get_physical_plan(indexed)
    assert with_position(table("name string", []), ["name"]).count() == 0


def test_forward_fill_propagates_values_across_range_partitions(frame):
    rng = np.random.default_rng(2)
    columns = {
        "id": rng.permutation(2000) * 3,
        "rare": np.where(rng.random(2000) < 0.003, rng.random(2000), np.nan),
        "a.b": np.where(rng.random(2000) < 0.7, rng.random(2000), np.nan),
        "never": np.full(2000, np.nan),
    }
    filled = (
        forward_fill(frame(**columns), ["id"])
        .toPandas()
        .sort_values("id", ignore_index=True)
    )
    expected = pd.DataFrame(columns).sort_values("id", ignore_index=True).ffill()
    pd.testing.assert_frame_equal(filled, expected)
