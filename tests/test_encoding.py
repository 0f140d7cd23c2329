import pytest
from pyspark.ml import Pipeline, PipelineModel

from tabmill.operators.encoding import (
    CenteredLabelEncoder,
    OneHotEncoder,
    deduplicate_column_names,
)
from tabmill.operators.preparation import build_training_matrix
from tests.tables import collect_sorted_rows


def test_one_hot_encoding_is_case_and_whitespace_sensitive(table):
    df = table("id int, kind string", [(1, "b"), (2, None), (3, "B"), (4, "b ")])
    model = OneHotEncoder(prefixes={"kind": "P"}).fit(df)
    encoded_df = model.transform(df)
    assert [indicator.feature for indicator in model.indicators] == [
        "P_B",
        "P_b",
        "P_b ",
    ]
    assert encoded_df.columns == ["id", "P_B", "P_b_2", "P_b "]
    assert collect_sorted_rows(encoded_df) == [
        (1, 0, 1, 0),
        (2, 0, 0, 0),
        (3, 1, 0, 0),
        (4, 0, 0, 1),
    ]
    with pytest.raises(ValueError, match="more than 2 categories"):
        OneHotEncoder(prefixes={"kind": "P"}, max_indicators=2).fit(df)


def test_deduplicate_column_names_avoids_suffix_collisions():
    assert deduplicate_column_names(["a", "A", "a_2", "id"], ["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "id_2",
    ]


@pytest.mark.parametrize("max_inline", [100, 0])
def test_centered_label_encoder_saves_and_loads_inline_and_table_mappings(
    table, tmp_path, max_inline
):
    train_df = table("id int, `k.ind` string", list(enumerate("aabcad")) + [(6, None)])
    encoder = CenteredLabelEncoder(columns=["k.ind"], max_inline=max_inline)
    Pipeline(stages=[encoder]).fit(train_df).save(str(tmp_path / "codes"))
    scoring_df = train_df.union(table("id int, kind string", [(7, "unseen")]))
    encoded_df = PipelineModel.load(str(tmp_path / "codes")).transform(scoring_df)
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [
        -0.5,
        -0.5,
        0.5,
        1.5,
        -0.5,
        2.5,
        None,
        0.0,
    ]


def test_long_categories_are_encoded_without_truncation(table):
    df = table(
        "id int, note string",
        [(i, "x" * 60_000 + suffix) for i, suffix in enumerate("cab")],
    )
    encoded_df = CenteredLabelEncoder(columns=["note"]).fit(df).transform(df)
    assert collect_sorted_rows(encoded_df) == [(0, 1.0), (1, -1.0), (2, 0.0)]


def test_scoring_reuses_training_imputation_and_encoding(table):
    rows = [
        (1, 0, "a", 1, 9),
        (2, 1, "b", 2, 9),
        (3, 0, "c", 6, 9),
        (4, 0, "c", 3, 9),
        (5, 1, "z", None, 8),
    ]
    matrix = build_training_matrix(
        table("id int, y int, kind string, n int, fixed int", rows), "id", "y"
    )
    assert matrix.features == ["n", "kind"]
    scoring_df = table(
        "id int, n int, kind string", [(1, None, "a"), (2, 50, None), (3, 1, "z")]
    )
    assert collect_sorted_rows(matrix.scoring_preparation().transform(scoring_df)) == [
        (1, 3.0, -1.5),
        (2, 50.0, 0.5),
        (3, 1.0, 0.0),
    ]
