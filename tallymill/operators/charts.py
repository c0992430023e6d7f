"""Compute the data for histograms, density curves and scatter plots, without rendering them.

Operators that need a column's range scan their input twice, so pass them a materialized or checkpointed table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from tallymill.functions.names import column, quoted
from tallymill.operators.cleaning import filter_missing
from tallymill.operators.profiling import column_ranges
from tallymill.sources.local import local_table

_HISTOGRAM_SCHEMA = "bin_no int, bin_low double, bin_high double, row_count bigint"
_DENSITY_SCHEMA = "point_no int, value double, density double, scaled_density double"

# At this many bandwidths from its centre, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def histogram(df: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Count values in equal-width bins from min to max, including empty bins. Return no rows if there are no values.

    Each bin includes its lower edge, and the last bin also includes its upper edge. The range of a constant
    column is widened by 0.5 on each side.
    """
    low, high = column_ranges(df, [value_col])[value_col]
    if low is None:
        return local_table(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def get_bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    # Rounding error can put a value near an edge in the adjacent bin, so correct it against the reported edges.
    value = column(value_col)
    approx_bin = col("_guess")
    index = (
        approx_bin
        + (value >= get_bin_edge(approx_bin + 1)).cast("int")
        - (value < get_bin_edge(approx_bin)).cast("int")
    )
    binned_df = (
        df.filter(value.isNotNull())
        .withColumn("_guess", _grid_cell(value, low, high, bins))
        .select(least(index + 1, lit(bins)).alias("bin_no"), lit(1).alias("hit"))
    )
    all_bins_df = local_table(
        df.sparkSession, [(n + 1, 0) for n in range(bins)], "bin_no int, hit int"
    )
    bin_no = col("bin_no")
    return (
        binned_df.union(all_bins_df)
        .groupBy(bin_no)
        .agg(F.sum("hit").alias("row_count"))
        .select(
            bin_no,
            get_bin_edge(bin_no - 1).alias("bin_low"),
            get_bin_edge(bin_no).alias("bin_high"),
            "row_count",
        )
        .orderBy(bin_no)
    )


def density_curve(
    df: DataFrame, value_col: str, points: int = 200, bins: int = 20
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points from the minimum to the maximum value.

    The bandwidth follows Scott's rule, ``stddev * n^(-1/5)``. ``scaled_density`` overlays a histogram of
    ``bins`` bins. Fewer than two distinct values produce no rows. Equal values are grouped and weighted by count.
    Each contributes only to the points where its kernel is nonzero, which become fewer as the table grows.
    """
    samples_df = df.select(column(value_col).cast("double").alias("sample")).dropna()
    stats_df = samples_df.selectExpr(
        "count(*)", "min(sample)", "max(sample)", "stddev_samp(sample)"
    )
    count, low, high, stddev = stats_df.first()
    if low == high:
        return local_table(df.sparkSession, [], _DENSITY_SCHEMA)
    if not math.isfinite(stddev):
        raise OverflowError(f"the variance of {value_col} is too large for a double")
    bandwidth = stddev * count**-0.2
    step = (high - low) / (points - 1)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1

    grid_index = ((col("sample") - low) / step).cast("int")
    kernel_support = sequence(
        greatest(grid_index - radius, lit(0)),
        least(grid_index + radius, lit(points - 1)),
    )
    position = low + col("point_no") * (high - low) / (points - 1)
    distance = (position - col("sample")) / bandwidth
    kernels_df = (
        samples_df.groupBy("sample")
        .count()
        .withColumn("point_no", explode(kernel_support))
        .select(
            "point_no", (col("count") * exp(-0.5 * distance * distance)).alias("weight")
        )
    )
    all_points_df = local_table(
        df.sparkSession,
        [(n, 0.0) for n in range(points)],
        "point_no int, weight double",
    )
    density = F.sum("weight") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels_df.union(all_points_df)
        .groupBy("point_no")
        .agg(
            density.alias("density"),
            (density * (count * (high - low) / bins)).alias("scaled_density"),
        )
        .select("point_no", position.alias("value"), "density", "scaled_density")
        .orderBy("point_no")
    )


def scatter_points(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    min_col: str | None = None,
) -> DataFrame:
    """Return each distinct complete point with its ``row_count`` and, optionally, the minimum ``first_<min_col>``."""
    extra_aggs = [F.min(column(min_col)).alias(f"first_{min_col}")] if min_col else []
    complete_df = filter_missing(df, [*group_cols, x, y])
    return complete_df.groupBy(*map(quoted, [*group_cols, x, y])).agg(
        F.count("*").alias("row_count"), *extra_aggs
    )


def scatter_grid(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = (), cells: int = 50
) -> DataFrame:
    """Count the points with no missing values per ``x_cell`` and ``y_cell`` of a grid spanning their range."""
    complete_df = filter_missing(df, [*group_cols, x, y])
    ranges = column_ranges(complete_df, [x, y])
    binned_df = complete_df.select(
        *map(quoted, group_cols),
        _grid_cell(column(x), *ranges[x], cells).alias("x_cell"),
        _grid_cell(column(y), *ranges[y], cells).alias("y_cell"),
    )
    return scatter_points(binned_df, "x_cell", "y_cell", group_cols)


def _grid_cell(
    value: Column, low: float | None, high: float | None, cells: int
) -> Column:
    if low == high:
        return lit(0)
    return least(floor((value - low) * cells / (high - low)), lit(cells - 1)).cast(
        "int"
    )
