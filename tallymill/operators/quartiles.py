"""Summary statistics and box plots, with exact or approximate quartiles.

Exact quartiles are interpolated linearly at the zero-based positions (n-1)/4, (n-1)/2 and 3(n-1)/4 of the
sorted values. They are computed from value counts, so the table is scanned once and a frequent value is
shuffled as a few partial counts. Approximate quartiles use KLL sketches, so no raw values are shuffled;
results may differ slightly between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    kll_sketch_agg_double,
    lit,
    spark_partition_id,
    struct,
    var_pop,
    when,
)

from tallymill.functions.names import column, quoted
from tallymill.operators.profiling import sketch_merge_key
from tallymill.scratch import checkpoint, materialize
from tallymill.sources.local import local_table

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Spark's percentile holds a group's distinct values in one task. Above this limit, rank with range partitioning.
MAX_VALUES_IN_ONE_TASK = 500_000

# At this sketch size, the normalized rank error of an approximate quartile is typically below 1/10,000.
_SKETCH_SIZE = 8192

_QUARTILE_PROBABILITIES_SQL = (
    f"array({', '.join(f'{prob}D' for prob in QUARTILES.values())})"
)
_STATISTICS = ("mean_value", "std_dev", "min_value", *QUARTILES, "max_value")

DESCRIPTION_SCHEMA = "column_name string, value_count bigint, " + ", ".join(
    f"{s} double" for s in _STATISTICS
)


def describe_numeric(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, quartiles and max for each ``column_name``."""
    unpivoted = df.unpivot([], list(map(quoted, columns)), "column_name", "value")
    values = _grouped_values(unpivoted, "value", ["column_name"])
    summary = (
        _with_std_dev(*_exact_summary(values)) if exact else _approx_summary(values)
    )
    column_stats = summary.withColumn("column_name", col("group.column_name"))
    names_df = local_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    all_column_stats = names_df.join(column_stats, "column_name", "left").fillna(
        0, "value_count"
    )
    return all_column_stats.select("column_name", "value_count", *_STATISTICS)


def box_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute box plot statistics: one row per group with non-null values, or exactly one row without ``by``.

    The fences are 1.5 * IQR below Q1 and above Q3. Each whisker ends at the most extreme value within its
    fence, and never inside the box. ``outlier_count`` counts the values strictly outside the fences.
    """
    values = _grouped_values(df, value, by)
    if exact:
        counts, summary = _exact_summary(values)
    else:
        counts = values.withColumn("copies", lit(1))
        summary = materialize(_approx_summary(values))
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    return (
        counts.join(_with_fences(summary), "group")
        .groupBy(*(col("group")[name].alias(name) for name in by))
        .agg(
            expr("coalesce(sum(copies), 0) AS value_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr(
                f"least(min(value) FILTER (WHERE {within_fences}), max(q1)) AS whisker_low"
            ),
            expr(
                f"greatest(max(value) FILTER (WHERE {within_fences}), max(q3)) AS whisker_high"
            ),
            expr(
                f"coalesce(sum(copies) FILTER (WHERE NOT {within_fences}), 0) AS outlier_count"
            ),
        )
    )


def box_outliers(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows that :func:`box_stats` counts as outliers, with ``lower_fence`` and ``upper_fence``."""
    _, summary = _exact_summary(_grouped_values(df, value, by))
    fences = _with_fences(summary).select(
        col("group").alias("_group"), "lower_fence", "upper_fence"
    )
    is_outlier = ~column(value).between(col("lower_fence"), col("upper_fence"))
    return (
        df.join(fences, _group(by) == col("_group")).filter(is_outlier).drop("_group")
    )


def _group(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*map(quoted, by)) if by else lit(0)


def _with_fences(summary: DataFrame) -> DataFrame:
    margin_sql = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return summary.selectExpr(
        "*", f"q1 - {margin_sql} AS lower_fence", f"q3 + {margin_sql} AS upper_fence"
    )


def _grouped_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.select(
        _group(by).alias("group"), column(value).cast("double").alias("value")
    ).dropna()


def _exact_summary(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the value counts (``copies``) and a per-group summary of exact quartiles and basic statistics.

    For high-cardinality input, the summary is materialized. Spark then knows whether it is small enough to
    broadcast, and otherwise can split a skewed group when the two are joined.
    """
    observation = Observation()
    aggregated = values.groupBy("group", "value").agg(count("*").alias("copies"))
    counts = checkpoint(aggregated.observe(observation, count("*").alias("rows")))
    if observation.get["rows"] <= MAX_VALUES_IN_ONE_TASK:
        return counts, _summarize_counts(
            counts,
            _quartile_columns(
                f"percentile(value, {_QUARTILE_PROBABILITIES_SQL}, copies)"
            ),
        )
    quartiles = [
        _interpolate_quantile(prob).alias(name) for name, prob in QUARTILES.items()
    ]
    return counts, materialize(_summarize_counts(_with_ranks(counts), quartiles))


def _summarize_counts(counts: DataFrame, quartiles: Sequence[Column]) -> DataFrame:
    return counts.groupBy("group").agg(
        F.sum("copies").alias("value_count"),
        expr(
            "least(greatest(sum(value * copies) / sum(copies), min(value)), max(value)) AS mean_value"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *quartiles,
    )


def _with_std_dev(counts: DataFrame, summary: DataFrame) -> DataFrame:
    std_dev = expr(
        "sqrt(try_divide(sum(copies * pow(value - mean_value, 2)), value_count - 1)) AS std_dev"
    )
    return counts.join(summary, "group").groupBy(*summary.columns).agg(std_dev)


def _approx_summary(values: DataFrame) -> DataFrame:
    """Compute per-group summary statistics in a single pass. Only the quartiles are approximate."""
    bucket_stats = (
        values.withColumn("bucket", sketch_merge_key())
        .groupBy("group", "bucket")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
    )
    window = Window.partitionBy("group")
    merged_sketch_sql = f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"
    sum_of_squares_sql = "sum(size * (variance + pow(mean - mean_value, 2)))"
    return (
        bucket_stats.withColumn(
            "mean_value",
            expr("sum(size * mean)").over(window) / F.sum("size").over(window),
        )
        .groupBy("group", "mean_value")
        .agg(
            F.sum("size").alias("value_count"),
            expr(f"sqrt(try_divide({sum_of_squares_sql}, sum(size) - 1)) AS std_dev"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            *_quartile_columns(
                f"kll_sketch_get_quantile_double({merged_sketch_sql}, {_QUARTILE_PROBABILITIES_SQL})"
            ),
        )
    )


def _quartile_columns(array_sql: str) -> list[Column]:
    return [
        expr(f"{array_sql}[{index}] AS {name}") for index, name in enumerate(QUARTILES)
    ]


def _with_ranks(counts: DataFrame) -> DataFrame:
    """Add each group's ``total`` and each value's zero-based ``first_rank``.

    Values are range-partitioned to avoid moving a whole group into one task. The per-group window processes
    one row per partition, and the per-partition window processes only that partition's values.
    """
    partitioned = checkpoint(
        counts.repartitionByRange("group", "value").withColumn(
            "part", spark_partition_id()
        )
    )
    window = Window.partitionBy("group")
    offsets = (
        partitioned.groupBy("group", "part")
        .agg(F.sum("copies").alias("size"))
        .select(
            "group",
            "part",
            (F.sum("size").over(window.orderBy("part")) - col("size")).alias("offset"),
            F.sum("size").over(window).alias("total"),
        )
    )
    local_rank = F.sum("copies").over(
        Window.partitionBy("group", "part").orderBy("value")
    ) - col("copies")
    return partitioned.join(offsets, ["group", "part"]).withColumn(
        "first_rank", col("offset") + local_rank
    )


def _interpolate_quantile(prob: float) -> Column:
    """Build an aggregate expression that linearly interpolates a quantile from ranked values.

    The value at a given rank is the largest one whose ``first_rank`` does not exceed that rank.
    """
    position = prob * (col("total") - 1)
    lower = F.max(when(col("first_rank") <= floor(position), col("value")))
    upper = F.max(when(col("first_rank") <= ceil(position), col("value")))
    return lower + F.max(position - floor(position)) * (upper - lower)
