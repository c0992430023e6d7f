"""Tests for quartiles, chart data and correlations, using NumPy and pandas as references."""

import numpy as np
import pandas as pd
import pytest

from tallymill.operators import charts, quartiles
from tallymill.operators.correlation import correlation_matrix, pair_moments
from tests.brute_force.specs import to_rows
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture(params=["in one task", "in ranges"])
def either_method(request, monkeypatch):
    """Run a test on both the single-task path and the range-partitioned path used for high-cardinality data."""
    if request.param == "in ranges":
        monkeypatch.setattr(quartiles, "MAX_VALUES_IN_ONE_TASK", -1)
        request.getfixturevalue("like_a_cluster")


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "hot": [*rng.lognormal(size=900).tolist(), *[1.0] * 400],
        None: [-3.0, 1.0, 2.0, 2.0, 3.0, 40.0],
        "single": [7.0],
        "on the fence": [0.0, 3.0, 4.0, 5.0, 8.0],
        "whisker inside the box": [0.0, 10.0, 10.0, 10.0],
    }


def test_box_stats_and_outliers_match_numpy(table, groups, either_method):
    df = table(
        "group string, value double",
        [(name, v) for name, values in groups.items() for v in [*values, None]],
    )
    expected_stats, expected_outliers = [], []
    for name, values in groups.items():
        q1, q2, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in values if low <= value <= high]
        expected_stats.append(
            (
                name,
                len(values),
                q1,
                q2,
                q3,
                min(q1, *inliers),
                max(q3, *inliers),
                len(values) - len(inliers),
            )
        )
        expected_outliers += [
            (name, value, low, high) for value in values if not low <= value <= high
        ]
    assert_rows_equal(quartiles.box_stats(df, "value", ["group"]), expected_stats)
    assert_rows_equal(quartiles.box_outliers(df, "value", ["group"]), expected_outliers)


def test_describe_numeric_matches_pandas_including_constant_and_null_columns(
    table, either_method
):
    rows = [
        (1e9 + (n * n % 17) / 7, n % 4, 0.1, 5.0 if n == 0 else None, None)
        for n in range(50)
    ]
    df = table(
        "`far.off` double, whole int, constant double, single double, empty double",
        rows,
    )
    expected = (
        pd.DataFrame(rows, columns=df.columns, dtype=float)
        .describe()
        .T.astype({"count": int})
    )
    assert_rows_equal(
        quartiles.describe_numeric(df, df.columns), to_rows(expected.reset_index())
    )


def test_approximate_quartiles_stay_within_tolerance_beyond_sketch_capacity(spark):
    row_count = 1_000_003
    shuffled_df = spark.range(0, row_count, numPartitions=16).selectExpr(
        f"1e9 + id * 7919 % {row_count} AS v"
    )
    (row,) = quartiles.describe_numeric(shuffled_df, ["v"], exact=False).collect()
    values = 1e9 + np.arange(row_count)
    expected = (row_count, values.mean(), values.std(ddof=1), values[0], values[-1])
    assert (
        row.value_count,
        row.mean_value,
        row.std_dev,
        row.min_value,
        row.max_value,
    ) == pytest.approx(expected, 1e-9)
    assert [row.q1, row.q2, row.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), abs=row_count / 1000
    )


@pytest.mark.parametrize("exact", [True, False])
def test_box_stats_handles_all_null_column(table, exact):
    assert_rows_equal(
        quartiles.box_stats(table("v double", [(None,)]), "v", exact=exact),
        [(0, *[None] * 5, 0)],
    )


@pytest.mark.parametrize(
    "values", [[n / 10 for n in range(31)], [4.0] * 3, [-5.0, 1e6]]
)
def test_histogram_counts_are_consistent_with_bin_edges(table, values):
    bins = collect_rows(
        charts.histogram(table("v double", zip([*values, None])), "v", bins=10)
    )
    assert [b[1] for b in bins] + [bins[-1][2]] == pytest.approx(
        np.histogram_bin_edges(values, 10)
    )
    assert [b[3] for b in bins] == [
        sum(low <= v and (v < high or n == 10) for v in values)
        for n, low, high, _ in bins
    ]


def test_density_curve_matches_full_kde_despite_kernel_truncation(table):
    values = np.array([*np.random.default_rng(0).normal(size=3000).round(2), 500.0])
    grid = np.linspace(values.min(), 500, 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    density = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / (2 * np.pi) ** 0.5
    )
    curve = charts.density_curve(
        table("v double", zip(values.tolist())), "v"
    ).toPandas()
    assert (density == 0).any()
    np.testing.assert_allclose(curve.density, density, rtol=1e-8, atol=1e-300)
    np.testing.assert_allclose(
        curve.scaled_density, curve.density * len(values) * np.ptp(values) / 20
    )


def test_charts_are_empty_with_insufficient_data(table):
    assert charts.histogram(table("v double", [(None,)]), "v").count() == 0
    assert charts.density_curve(table("v double", [(1.0,), (1.0,)]), "v").count() == 0


def test_scatter_grid_ignores_points_with_null_coordinates(table):
    df = table("x int, y int", [(0, 5), (9, 5), (10, 5), (1000, None)])
    assert_rows_equal(
        charts.scatter_grid(df, "x", "y", cells=5), [(0, 0, 1), (4, 0, 2)]
    )


def test_correlation_uses_pairwise_complete_rows(table):
    rows = [
        (n, 1e8 - n * n, 6.1, n % 2 if n < 7 else None, None if n % 2 else n, None)
        for n in range(40)
    ]
    df = table(
        "a int, b double, constant double, early int, even int, empty int", rows
    ).repartition(7)
    pandas_df = pd.DataFrame(rows, columns=df.columns, dtype=float)
    expected = []
    for a in pandas_df:
        for b in pandas_df:
            complete_rows = pandas_df.dropna(subset=[a, b])
            has_variance = (
                complete_rows[a].nunique() > 1 and complete_rows[b].nunique() > 1
            )
            expected.append(
                (
                    a,
                    b,
                    len(complete_rows),
                    (
                        float(complete_rows[a].corr(complete_rows[b]))
                        if has_variance
                        else None
                    ),
                )
            )
    assert_rows_equal(correlation_matrix(df, df.columns), expected)


def test_correlation_is_numerically_stable_far_from_column_mean(table):
    rows = [(1e14, None), (1.0, 1.0), (2.0, 3.0), (3.0, 2.0)]
    result_df = correlation_matrix(table("a double, b double", rows), ["a", "b"])
    assert_rows_equal(
        result_df,
        [
            ("a", "a", 4, 1.0),
            ("a", "b", 3, 0.5),
            ("b", "a", 3, 0.5),
            ("b", "b", 3, 1.0),
        ],
    )


def test_pair_moments_aggregates_before_exploding(spark):
    plan = get_physical_plan(
        pair_moments(
            spark.range(9).selectExpr("id AS a", "nullif(id, 3) AS b"), ["a", "b"]
        )
    )
    assert "Generate" not in plan.rpartition("HashAggregate")[2]


def test_variance_overflow_returns_null_or_raises(table):
    df = table("huge double, plain double", [(1e200, 1.0), (0.0, 2.0), (1.0, 4.0)])
    assert (
        correlation_matrix(df, df.columns)
        .where("column_a != column_b")
        .first()
        .correlation
        is None
    )
    with pytest.raises(OverflowError, match="huge"):
        charts.density_curve(df, "huge")
