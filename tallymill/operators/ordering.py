"""Top-k queries and row numbering that avoid sorting a whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallymill.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def custom_sort_key(column_name: str, values: Sequence[str]) -> Column:
    """Return the one-based position of the column's value in ``values``, for sorting in a custom order."""
    return array_position(lit(list(values)), col(column_name)).cast("int")


def preview(df: DataFrame, order_by: SortOrder, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order. Each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the top ``k`` rows with a one-based row number as the first column. Ties at the cutoff add no rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return preview(df, order_by, k).select(row_number.alias(output_col), "*")


def top_k_per_group(
    df: DataFrame,
    partition_by: SortOrder,
    order_by: SortOrder,
    k: int,
    output_col: str = "row_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based row number.

    Spark also applies the row number filter before the shuffle, so a skewed group sends at most ``k``
    rows per task (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    ranked_df = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked_df.filter(col(output_col) <= k).withColumn(
        output_col, col(output_col).cast("long")
    )


def sort_with_range_partitioning(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, but salt the sort key so that skewed values can span several partitions.

    The salt is the input partition ID, which unlike a random number is stable across task retries.
    Sampling the range boundaries requires an extra scan of ``df``.
    """
    salted_df = df.withColumn("_origin", spark_partition_id())
    return (
        salted_df.repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str = "row_no", start: int = 1
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers from ``start``. The order of tied rows is unspecified.

    Rows are numbered within range partitions, and only the partition sizes are collected, to compute their
    offsets. The checkpoint fixes the range boundaries, which would be resampled on recomputation.
    """
    sorted_df = checkpoint(
        sort_with_range_partitioning(df, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1),
    )
