import pytest
from pyspark.sql.functions import lit

from tabmill.functions.scalar import inverse_log_target, log_target, predicted_class
from tabmill.operators.metrics import (
    classification_report,
    regression_metrics,
    roc_auc,
    roc_curve,
)
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def scored(frame):
    return frame(
        y=[0, 0, 1, 0, 1, 1, 1], score=[0.1, 0.4, 0.4, 0.6, 0.7, 0.9, float("nan")]
    )


def test_tied_scores_share_roc_threshold_and_get_half_credit_in_auc(scored):
    assert [row[:3] for row in collect_sorted_rows(roc_curve(scored, "y", "score"))][
        :3
    ] == [
        (0.1, 3, 3),
        (0.4, 3, 2),
        (0.6, 2, 1),
    ]
    assert roc_auc(scored, "y", "score").first() == pytest.approx((3, 3, 7.5 / 9))
    assert roc_auc(scored.filter("y = 1"), "y", "score").first() == (3, 0, None)


def test_classification_report(scored):
    report = collect_sorted_rows(
        classification_report(scored.dropna(), "y", predicted_class("score", 0.3))
    )
    expected = [
        ("0", 1, 1 / 3, 0.5, 3),
        ("1", 0.6, 1, 0.75, 3),
        ("weighted", 0.8, 2 / 3, 0.625, 6),
    ]
    assert report == [pytest.approx(row) for row in expected]
    empty_report = classification_report(scored.filter("y = 2"), "y", lit(1))
    assert [row[1:] for row in collect_sorted_rows(empty_report)] == [(0, 0, 0, 0)] * 3


def test_r2_can_be_negative_and_log_error_undefined(frame):
    df = frame(g=list("aaabb"), y=[1, 2, 3, 0.1, 0.1], said=[3, 2, 1, -1, 0.1])
    poor_fit, constant_target = collect_sorted_rows(
        regression_metrics(df, "y", "said", ["g"])
    )
    assert poor_fit[2] == pytest.approx((8 / 3) ** 0.5) and poor_fit[
        4
    ] == pytest.approx(-3)
    assert constant_target[3:] == (None, None)


def test_log_target_round_trips(frame):
    restored = frame(x=[-1.0, 0.0, 4e7]).select(inverse_log_target(log_target("x")))
    assert [value for (value,) in collect_sorted_rows(restored)] == [
        None,
        0,
        pytest.approx(4e7),
    ]
