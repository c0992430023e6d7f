"""Linear regression on numeric and categorical columns: fitting, prediction and evaluation."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, inline_outer, lit

from tallymill.functions.names import column, quoted
from tallymill.operators.cleaning import MEAN_SQL
from tallymill.operators.features import indicator_name
from tallymill.operators.least_squares import solve_min_norm
from tallymill.operators.ordering import preview
from tallymill.operators.profiling import column_ranges, summarize_columns
from tallymill.scratch import checkpoint
from tallymill.shipping import check_model_size
from tallymill.sources.local import local_table

INTERCEPT = "(intercept)"

_EFFECTS_SCHEMA = "column_name string, level string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: an intercept, a slope per numeric column, and ``effects`` for the categorical levels.

    A model fitted without any non-null target has no intercept or coefficients and always predicts null.
    """

    intercept: float | None
    slopes: Mapping[str, float]
    categorical: tuple[str, ...]
    effects: DataFrame

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column. Unseen categorical levels contribute 0."""
        bias = lit(self.intercept).cast("double")
        df = df.withColumn(
            output_col,
            sum((slope * column(name) for name, slope in self.slopes.items()), bias),
        )
        for name in self.categorical:
            effects = self.effects.filter(F.col("column_name") == name)
            lookup = effects.selectExpr("level AS _level", "coefficient AS _effect")
            df = (
                df.join(lookup, column(name) == F.col("_level"), "left")
                .withColumn(
                    output_col, column(output_col) + coalesce("_effect", lit(0.0))
                )
                .drop("_level", "_effect")
            )
        return df

    def coefficients(self, with_intercept: bool = True) -> DataFrame:
        """Return the model's coefficients as rows of ``feature_name`` and ``coefficient``."""
        rows = list(self.slopes.items())
        if with_intercept and self.intercept is not None:
            rows.append((INTERCEPT, self.intercept))
        numeric_df = local_table(
            self.effects.sparkSession, rows, "feature_name string, coefficient double"
        )
        feature_name = indicator_name(F.col("column_name"), F.col("level"))
        return numeric_df.union(self.effects.select(feature_name, "coefficient"))


def fit_linear(
    df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> LinearModel:
    """Fit ordinary least squares with an intercept and no regularization on rows with a non-null target.

    Categorical columns are one-hot encoded without dropping a level. If the solution is not unique, the
    minimum-norm one is chosen, so a constant feature gets a coefficient of 0. All-null numeric columns are
    skipped; partially null ones must be imputed first. The input is scanned twice and its rows are never
    shuffled. Only aggregates are collected, after a check against the session's maximum model size.
    """
    train_df = df.filter(column(target).isNotNull())
    stats = summarize_columns(
        train_df, [target, *numeric], filled="count({0})", mean=MEAN_SQL
    ).collect()
    non_null_counts = {name: count for name, count, _ in stats if count}
    if target not in non_null_counts:
        return LinearModel(
            None,
            {},
            tuple(categorical),
            local_table(df.sparkSession, [], _EFFECTS_SCHEMA),
        )
    row_count = non_null_counts[target]
    if cols_with_nulls := [
        name for name, count in non_null_counts.items() if count < row_count
    ]:
        raise ValueError(
            f"fill the missing values of {', '.join(cols_with_nulls)} before fitting"
        )

    means = {name: mean for name, _, mean in stats if name in non_null_counts}
    terms = [
        target,
        *(name for name in numeric if name in non_null_counts),
        *categorical,
    ]
    offset, solution = _solve_least_squares(
        _cross_products(train_df, terms, means), len(means), row_count
    )
    slopes = {
        terms[term_idx]: coef for term_idx, _, coef in solution if term_idx < len(means)
    }
    effects = [
        (terms[term_idx], level, coef)
        for term_idx, level, coef in solution
        if term_idx >= len(means)
    ]
    intercept = (
        means[target]
        + offset
        - sum(slope * means[name] for name, slope in slopes.items())
    )
    return LinearModel(
        intercept,
        slopes,
        tuple(categorical),
        local_table(df.sparkSession, effects, _EFFECTS_SCHEMA),
    )


def _cross_products(
    df: DataFrame, terms: Sequence[str], means: Mapping[str, float]
) -> DataFrame:
    """Compute one triangle of the sparse Gram matrix: the summed ``product`` of co-occurring features ``a``, ``b``.

    Features are named ``<index in terms>:<level>``. Numeric terms (those in ``means``) have no level and are
    mean-centered. Rows are first aggregated per combination of levels, so one-hot columns are never built.
    """
    features = [
        f"'{term_idx}:'" if name in means else f"concat('{term_idx}:', term_{term_idx})"
        for term_idx, name in enumerate(terms)
    ]
    factors = [
        f"term_{term_idx}" if name in means else "1D"
        for term_idx, name in enumerate(terms)
    ]
    term_indices = range(len(terms))
    entries_sql = ", ".join(
        f"struct({features[a]} AS a, {features[b]} AS b, sum({factors[a]} * {factors[b]}) AS product)"
        for a in term_indices
        for b in term_indices[a:]
    )
    return (
        df.select(
            *(
                column(name) - means[name] if name in means else column(name)
                for name in terms
            )
        )
        .toDF(*(f"term_{term_idx}" for term_idx in term_indices))
        .groupBy(
            *(
                f"term_{term_idx}"
                for term_idx in term_indices
                if terms[term_idx] not in means
            )
        )
        .agg(expr(f"array({entries_sql}) AS entries"))
        .select(inline_outer("entries"))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"))
    )


def _solve_least_squares(
    cross_products: DataFrame, n_numeric: int, row_count: int
) -> tuple[float, list[tuple[int, str, float]]]:
    """Regress the first term on the others.

    Return the intercept and a ``(term index, level, coefficient)`` tuple for each feature.
    """
    spark = cross_products.sparkSession
    observation = Observation()
    checkpointed = checkpoint(
        cross_products.observe(
            observation, expr("sum(octet_length(a || b) + 16) AS bytes")
        )
    )
    check_model_size(
        spark, "the regression's cross products", observation.get["bytes"] or 0
    )
    entries = checkpointed.toArrow()
    values = entries["product"].to_numpy()
    names = pc.unique(entries["b"]).sort()
    if not np.isfinite(values).all():
        raise OverflowError("the products of some columns are too large for a double")

    features = [
        (int(term_idx), level)
        for term_idx, level in (name.split(":", 1) for name in names.to_pylist())
    ]
    cardinalities = Counter(
        term_idx for term_idx, _ in features if term_idx >= n_numeric
    )
    max_cardinality_term, n_levels = (
        cardinalities.most_common(1)[0] if cardinalities else (None, 0)
    )
    order = sorted(
        range(len(features)),
        key=lambda i: (features[i][0] == max_cardinality_term, features[i]),
    )
    n_cols = len(features) - n_levels
    check_model_size(spark, "the regression's matrix", 8 * len(features) * n_cols)

    # The Gram matrix has a row for every feature, but omits the columns of the highest-cardinality term.
    a, b = (pc.index_in(entries[side], names.take(order)).to_numpy() for side in "ab")
    gram = np.zeros((len(features), n_cols))
    counts = np.zeros(len(features))
    for row, col in ((a, b), (b, a)):
        gram[row[col < n_cols], col[col < n_cols]] = values[col < n_cols]
    # An indicator equals its square, so the diagonal gives its count. Centered columns sum to 0.
    counts[a[a == b]], counts[:n_numeric] = values[a == b], 0
    group_sums = np.vstack([gram[n_cols:], counts[:n_cols] - gram[n_cols:].sum(axis=0)])
    group_sizes = np.append(counts[n_cols:], row_count - counts[n_cols:].sum())
    intercept, *coefs = solve_min_norm(gram[:n_cols], group_sums, group_sizes)
    return intercept, [
        (*features[i], coef)
        for i, coef in zip(order[1:], np.hstack(coefs).tolist(), strict=True)
    ]


def feature_importance(model: LinearModel, k: int = 10) -> DataFrame:
    """Return the top ``k`` features by ``importance``, the absolute value of the coefficient."""
    importances = model.coefficients(with_intercept=False).withColumn(
        "importance", F.abs("coefficient")
    )
    return preview(importances, [desc("importance"), "feature_name"], k)


def fit_metrics(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``mse``, ``r2``, ``min_actual`` and ``max_actual``.

    They work with any grouping. ``r2`` uses the group's own mean, and is null if its actual values are constant.
    """
    actual_sql = quoted(actual)
    residual_sql = f"({quoted(actual)} - {quoted(predicted)})"
    mse_sql = f"avg({residual_sql} * {residual_sql})"
    return [
        F.count("*").alias("row_count"),
        expr(f"{mse_sql} AS mse"),
        expr(
            f"if(min({actual_sql}) < max({actual_sql}), 1 - try_divide({mse_sql}, var_pop({actual_sql})), NULL) AS r2"
        ),
        expr(f"min({actual_sql}) AS min_actual"),
        expr(f"max({actual_sql}) AS max_actual"),
    ]


def regression_metrics(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Return one row with :func:`fit_metrics` computed over the whole DataFrame."""
    return df.agg(*fit_metrics(actual, predicted))


def actual_vs_predicted(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Add each row's residual (``gap``) and the endpoints of a plot's identity line (``line_start``, ``line_end``)."""
    start, end = (
        lit(bound).cast("double") for bound in column_ranges(df, [actual])[actual]
    )
    return df.withColumns(
        {
            "gap": column(actual) - column(predicted),
            "line_start": start,
            "line_end": end,
        }
    )
