"""Tests for feature scaling, one-hot encoding and linear regression."""

import numpy as np
import pandas as pd
import pytest

from tallymill.operators import features, regression
from tallymill.operators.features import ColumnRoles, OneHot
from tallymill.shipping import MAX_MODEL_BYTES_SETTING
from tests.brute_force import specs
from tests.helpers import assert_rows_equal, settings

CATEGORICAL_TABLE = "id int, maker string, chip string", [
    (1, "b.c", "x"),
    (2, "B", None),
    (3, None, "x"),
    (4, "a b", "w"),
]


def test_min_max_scale_skips_unscalable_columns(table):
    df = table(
        "a int, constant double, empty double, text string",
        [(2, 5.0, None, "x"), (6, 5.0, None, "y")],
    )
    df = df.union(table(df.schema, [(3, None, None, None)]))
    assert_rows_equal(
        features.min_max_scale(df, [*df.columns, "absent"]),
        [(0.0, 0.0, None, "x"), (1.0, 0.0, None, "y"), (0.25, None, None, None)],
    )


def test_one_hot_encoding_matches_pandas(table):
    df = table(*CATEGORICAL_TABLE)
    expected = pd.get_dummies(df.toPandas().set_index("id"))
    encoder = OneHot.fit(df, ["maker", "chip"])
    assert [row.indicator for row in encoder.levels.orderBy("index").collect()] == list(
        expected.columns
    )
    nonzero_indices = [
        (row_id, np.flatnonzero(row).tolist()) for row_id, row in expected.iterrows()
    ]
    assert_rows_equal(
        encoder.encode(df).select("id", "indicators.indices"), nonzero_indices
    )


def test_encodes_high_cardinality_column_as_sparse_vector(spark, like_a_cluster):
    df = spark.range(3000).selectExpr("id", "format_string('%04d', id) AS maker")
    encoded_rows = OneHot.fit(df, ["maker"]).encode(df).collect()
    assert sorted(
        (r.id, r.indicators.size, *r.indicators.indices) for r in encoded_rows
    ) == [(n, 3000, n) for n in range(3000)]


def test_feature_vector_order_matches_describe_roles(table):
    df = table(*CATEGORICAL_TABLE).selectExpr(
        "*", "id / 4 AS weight", "'free text' AS note", "id AS price_b", "0 AS price_a"
    )
    roles = ColumnRoles.assign(df, "price_usa", "price", ["maker", "chip"], ["id"])
    encoder = OneHot.fit(df, roles.categorical)

    feature_names = ["weight", "maker_B", "maker_a b", "maker_b.c", "chip_w", "chip_x"]
    other_roles = [
        ("price_b", "target", None),
        ("price_a", "sibling", None),
        ("id", "key", None),
        ("note", "text", None),
    ]
    assert_rows_equal(
        features.describe_roles(roles, encoder),
        [(n, "feature", i) for i, n in enumerate(feature_names)] + other_roles,
    )
    encoded_df = features.features_and_target(df, roles, encoder).orderBy("id")
    rows = encoded_df.withColumn(
        "features", features.to_ml_vector(encoded_df.features)
    ).collect()
    assert [(*row.features.toArray(), row.target) for row in rows] == [
        (0.25, 0, 0, 1, 0, 1, 1),
        (0.5, 1, 0, 0, 0, 0, 2),
        (0.75, 0, 0, 0, 0, 1, 3),
        (1.0, 0, 1, 0, 1, 0, 4),
    ]


def test_rejects_table_without_target_column(table):
    with pytest.raises(ValueError, match="no column price_usa"):
        ColumnRoles.assign(table(*CATEGORICAL_TABLE), "price_usa", "price", [])


def make_collinear_frame():
    """Build collinear data: a doubled feature, a constant, a single-level category and a chip unique to one maker."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"size": rng.integers(0, 9, 60) * 1.0, "constant": 0.1, "plant": "only"}
    )
    pdf["double"] = 2 * pdf["size"]
    pdf["maker"] = [*rng.choice(["a:1", "", None], 57), "c", "c", "c"]
    pdf["chip"] = np.where(pdf.maker == "c", "own", "common")
    return pdf.assign(
        price=3 * pdf["size"] + 20 * (pdf.maker == "") + rng.normal(size=60)
    )


@pytest.mark.parametrize(
    "without_maker", [None, "d"], ids=["rows without a level", "every row with a level"]
)
def test_fit_returns_minimum_norm_solution(spark, without_maker):
    pdf = make_collinear_frame()
    pdf.loc[pdf.maker.isna(), "maker"] = without_maker
    df = spark.createDataFrame(pdf)
    model = regression.fit_linear(
        df, "price", ["size", "double", "constant"], ["plant", "maker", "chip"]
    )

    design_matrix = pd.get_dummies(pdf.drop(columns="price"), dtype=float)
    expected = specs.fit(design_matrix, pdf.price)
    assert_rows_equal(model.coefficients(), expected.items(), tolerance=1e-7)
    predicted = design_matrix @ expected.drop("(intercept)") + expected["(intercept)"]
    assert_rows_equal(
        model.predict(df).select("price", "predicted"),
        zip(pdf.price, predicted, strict=True),
        1e-7,
    )


def test_recovers_true_coefficients_for_high_cardinality_feature(spark):
    """Both sets of categorical effects sum to 0, so they are the minimum-norm solution."""
    levels_df = spark.range(100_000).selectExpr(
        "id % 20000 AS m", "id % 7 AS c", "double(hash(id) % 100) AS x"
    )
    df = levels_df.selectExpr(
        "string(m) AS maker",
        "string(c) AS chip",
        "x",
        "5 + 2 * x + (m - 9999.5D) + (c - 3) AS y",
    )
    expected = [
        ("(intercept)", 5.0),
        ("x", 2.0),
        *((f"chip_{c}", c - 3.0) for c in range(7)),
    ]
    expected += [(f"maker_{m}", m - 9999.5) for m in range(20_000)]
    assert_rows_equal(
        regression.fit_linear(df, "y", ["x"], ["chip", "maker"]).coefficients(),
        expected,
        tolerance=1e-6,
    )
    with settings(spark, {MAX_MODEL_BYTES_SETTING: "100000"}), pytest.raises(
        ValueError, match=MAX_MODEL_BYTES_SETTING
    ):
        regression.fit_linear(df, "y", ["x"], ["maker"])


def test_single_feature_fit_matches_spark_regr_functions(spark):
    df = spark.range(100).selectExpr(
        "id AS x", "if(id = 7, NULL, 2.5D * id + id % 3) AS y", "int(NULL) AS empty"
    )
    slope, intercept, r2 = df.selectExpr(
        "regr_slope(y, x)", "regr_intercept(y, x)", "regr_r2(y, x)"
    ).first()
    model = regression.fit_linear(df, "y", ["x", "empty"])
    assert_rows_equal(model.coefficients(), [("x", slope), ("(intercept)", intercept)])
    assert regression.regression_metrics(
        model.predict(df), "y"
    ).first().r2 == pytest.approx(r2)


def test_unseen_category_contributes_zero_to_prediction(table):
    model = regression.fit_linear(
        table("maker string, y int", [("a", 1), ("b", 5)]), "y", [], ["maker"]
    )
    predictions_df = model.predict(table("maker string", [("a",), ("new",), (None,)]))
    assert_rows_equal(predictions_df, [("a", 1.0), ("new", 3.0), (None, 3.0)])


def test_all_null_target_yields_empty_model(table):
    df = table("x int, maker string, y int", [(1, "a", None)])
    model = regression.fit_linear(df, "y", ["x"], ["maker"])
    assert (
        model.coefficients().count()
        == regression.feature_importance(model).count()
        == 0
    )
    assert model.predict(df).first().predicted is None


def test_rejects_partially_null_feature(table):
    with pytest.raises(ValueError, match="missing values of x"):
        regression.fit_linear(table("x int, y int", [(1, 1), (None, 2)]), "y", ["x"])


def test_rejects_overflowing_features(table):
    with pytest.raises(OverflowError):
        regression.fit_linear(
            table("x double, y int", [(1e200, 1), (0.0, 2)]), "y", ["x"]
        )
