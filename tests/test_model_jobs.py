"""End-to-end tests of the modelling jobs, using small ensembles evaluated on holdout data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabmill.plans.credit import arrivals
from tabmill.plans.credit.tables import read_new_applications
from tabmill.plans.houses import regression as houses
from tabmill.plans.houses.csv_prediction import house_csv_prediction
from tests.tables import read_pandas, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def holdout_auc(scores):
    holdout = scores[scores["split"] == "holdout"]
    ranks = holdout["probability"].rank()
    is_positive = holdout["target"] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_written_csv(output_dir, **options):
    return pd.concat(
        pd.read_csv(part, **options) for part in sorted(output_dir.glob("*.csv"))
    )


def test_streaming_scores_match_batch_scores_after_restart(spark, odd_dir, tmp_path):
    settings = replace(arrivals.APPLICATION_MODEL, trees=3)
    initial_scores = arrivals.stream_default_scoring(
        spark, odd_dir, str(tmp_path), settings
    ).toPandas()
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    for scores in (
        initial_scores,
        arrivals.stream_default_scoring(spark, odd_dir, str(tmp_path)).toPandas(),
    ):
        assert sorted(scores["sk_id_curr"]) == sorted(
            read_pandas(odd_dir, "application_test")["sk_id_curr"]
        )
        assert (
            scores["probability"].equals(scores["batch_probability"])
            and scores["probability"].nunique() > 1
        )


def test_house_price_cross_validation_returns_out_of_fold_predictions(spark, data_dir):
    predictions = houses.house_price_cross_validation(
        spark, data_dir, settings=replace(houses.PRICE_MODEL, trees=4)
    )
    predictions = predictions.toPandas().sort_values("id")
    assert predictions["fold"].is_monotonic_increasing and len(predictions) == len(
        read_pandas(data_dir, "houses")
    )
    for _, fold in predictions.groupby("fold"):
        errors = fold["prediction"] - fold["sale_price"]
        r2 = 1 - np.mean(errors**2) / fold["sale_price"].var(ddof=0)
        assert r2 > 0.5 and np.allclose(fold["fold_r2"], r2)


def test_adaboost_reports_per_round_metrics(spark, data_dir):
    rounds = houses.adaboost_rounds(
        spark, data_dir, replace(houses.PRICE_MODEL, trees=4)
    ).toPandas()
    assert (
        sorted(rounds["round_no"]) == [1, 2, 3, 4] and rounds["holdout_r2"].min() > 0.5
    )
    np.testing.assert_allclose(
        rounds["tree_weight"], 2 * np.log(1 / rounds["average_loss"] - 1)
    )


def test_predicts_house_prices_from_raw_train_and_test_csv(spark, tmp_path):
    header = "id,neighborhood,lot_frontage,gr_liv_area,bsmt_full_bath,garage_area,"
    header += "heating_qc,exter_qual,remarks"
    train_lines = [
        f"{header},sale_price",
        "1,a,NA,900,0,10,x,y,,NA",
        "2,a,50,1000,1,,x,y,,100",
        "3,a,60 ft,1,1,1,x,y,,1",
        '4,a,,1100,1,30,x,y,"b, c",NA',
        "5,a,70,2000,1,40,x,y,,300",
        "5,a,70,2000,1,40,x,y,,300",
    ]
    (tmp_path / "train.csv").write_text("\n".join(train_lines))
    (tmp_path / "test.csv").mkdir()
    (tmp_path / "test.csv/part-0").write_text(f"{header}\n8,a,NA,1000,1.0,10.0,x,y,\n")
    (tmp_path / "test.csv/part-1").write_text(f"{header}\n9,a,70,2000,NA,40.0,x,y,\n")
    predictions = house_csv_prediction(spark, str(tmp_path), f"{tmp_path}/out")
    assert [row[:6] for row in collect_sorted_rows(predictions)] == [
        ("test", 0, 8, [None, 1000, 1, 10], None, None),
        ("test", 1, 9, [70, 2000, 1, 40], None, None),
        ("train", 0, 1, [None, 900, 0, 10], None, None),
        ("train", 1, 2, [50, 1000, 1, 10], 100, 0),
        ("train", 2, 4, [50, 1100, 1, 30], 100, 0),
        ("train", 3, 5, [70, 2000, 1, 40], 300, 1),
        ("train", 4, 5, [70, 2000, 1, 40], 300, 2),
    ]
    assert [row[6] for row in collect_sorted_rows(predictions)] == pytest.approx(
        [100, 300, 100, 300, 300, 300, 300]
    )
    assert pd.read_parquet(tmp_path / "out/line_counts")["rejected_lines"].sum() == 1
    assert list(read_written_csv(tmp_path / "out/predictions")) == ["id", "sale_price"]
