"""Pairwise Pearson correlations between columns that may contain nulls."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row

from tallymill.functions.names import column, quoted
from tallymill.operators.cleaning import column_means
from tallymill.sources.local import local_table

_CORRELATION_SCHEMA = (
    "column_a string, column_b string, pair_count bigint, correlation double"
)

# Above this ratio of uncorrected to corrected sum of squares, cancellation loses too much precision.
_MAX_CANCELLATION = 1e4


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each ordered pair of columns.

    Each pair uses the rows where both columns are non-null. The correlation is null if either column is
    constant over those rows or its variance overflows. The table is scanned twice, for the means and for
    the centred sums, without exploding or shuffling input rows. Numerically unstable pairs need extra scans.
    """
    results_by_pair = {}
    for moments in pair_moments(df, columns).collect():
        pair = columns[moments.a], columns[moments.b]
        if _has_variance(moments) and any(
            ss > _MAX_CANCELLATION * corrected_ss
            for ss, corrected_ss in _sums_of_squares(moments)
        ):
            # This pair's rows are far from a column's overall mean, so recompute the sums around their own means.
            non_null_df = df.filter(
                column(pair[0]).isNotNull() & column(pair[1]).isNotNull()
            )
            moments = pair_moments(non_null_df, pair).filter("a < b").first()
        results_by_pair[pair] = results_by_pair[pair[::-1]] = moments.n, _pearson(
            moments
        )
    rows = [
        (a, b, *results_by_pair.get((a, b), (0, None)))
        for a in columns
        for b in columns
    ]
    return local_table(df.sparkSession, rows, _CORRELATION_SCHEMA)


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete counts, centred sums and non-constant flags for column indices ``a <= b``.

    Rows are first aggregated by null pattern, within which a pair is either always or never complete. Each
    pattern therefore needs one sum per column and per pair, and only these aggregates are exploded into pairs.
    """
    means = column_means(df, columns)
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS v{i}" for i, name in enumerate(columns))
    )
    centred_df = values_df.withColumns(
        {
            f"c{i}": values_df[f"v{i}"] - means.get(name, 0.0)
            for i, name in enumerate(columns)
        }
    )

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(i) for i in indices)})"

    products_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, sum(c{a} * c{b}) AS product)" for a, b in pairs
    )
    return df.sparkSession.sql(
        f"""
        SELECT a, b, sum(n) AS n, sum(product) AS product,
               sum(sums[a]) AS sum_a, sum(squares[a]) AS squares_a, min(lows[a]) < max(highs[a]) AS varies_a,
               sum(sums[b]) AS sum_b, sum(squares[b]) AS squares_b, min(lows[b]) < max(highs[b]) AS varies_b
        FROM (
            SELECT count(*) AS n, {build_array_sql("sum(c{0})")} AS sums, {build_array_sql("sum(c{0} * c{0})")} AS squares,
                   {build_array_sql("min(v{0})")} AS lows, {build_array_sql("max(v{0})")} AS highs, array({products_sql}) AS products
            FROM (SELECT *, concat_ws('', {build_array_sql("if(v{0} IS NULL, '0', '1')")}) AS gaps FROM {{centred}})
            GROUP BY gaps
        ) LATERAL VIEW OUTER inline(products) pairs
        WHERE product IS NOT NULL
        GROUP BY a, b
        """,
        centred=centred_df,
    )


def _has_variance(moments: Row) -> bool:
    """Check that both columns vary, using min < max because rounding can give a constant column nonzero variance."""
    return moments.varies_a and moments.varies_b


def _sums_of_squares(moments: Row) -> list[tuple[float, float]]:
    """Return each column's sum of squares, both as aggregated and corrected for the mean of the pair's rows."""
    sums = [(moments.squares_a, moments.sum_a), (moments.squares_b, moments.sum_b)]
    return [(ss, ss - total * (total / moments.n)) for ss, total in sums]


def _pearson(moments: Row) -> float | None:
    if not _has_variance(moments):
        return None
    if moments.a == moments.b:
        return 1.0
    corrected_sums = [corrected_ss for _, corrected_ss in _sums_of_squares(moments)]
    if not all(0 < corrected_ss < math.inf for corrected_ss in corrected_sums):
        return None
    covariance = moments.product - moments.sum_a * (moments.sum_b / moments.n)
    return max(-1.0, min(1.0, covariance / math.prod(map(math.sqrt, corrected_sums))))
