"""Data profiling: schema, null counts, duplicates and cardinality. Each profile takes a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, element_at, expr, lit, pmod, spark_partition_id

from tallymill.functions.names import quoted
from tallymill.operators.ordering import custom_sort_key

WHOLE_RECORD = "(record)"
MERGE_BUCKETS = 256

# 2^16 registers give the HyperLogLog sketches a standard error of 0.4%.
_SKETCH_BITS = 16


def summarize_columns(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply the same aggregates to each column and return one row per ``column_name``, even for empty input.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder, such as ``filled="count({0})"``.
    """
    if not columns:
        return summarize_columns(
            df.selectExpr("double(NULL) AS nothing"), ["nothing"], **aggregates
        ).limit(0)
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    quoted_names = [quoted(name) for name in dict.fromkeys(columns)]
    summaries = df.selectExpr(
        *(f"struct({fields.format(name)}) AS {name}" for name in quoted_names)
    )
    return summaries.unpivot([], quoted_names, "column_name", "summary").select(
        "column_name", "summary.*"
    )


def column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the min and max of each numeric column; both are ``None`` if it has no non-null values."""
    ranges = summarize_columns(
        df, columns, low="double(min({0}))", high="double(max({0}))"
    )
    return {name: (low, high) for name, low, high in ranges.collect()}


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``filled_count`` (non-null) and ``missing_count`` (null) for each column."""
    return summarize_columns(
        df,
        df.columns,
        row_count="count(*)",
        filled_count="count({0})",
        missing_count="count(*) - count({0})",
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's one-based position (``column_no``), ``data_type`` and :func:`null_counts`."""
    column_no = custom_sort_key("column_name", df.columns)
    data_type = element_at(lit([dtype for _, dtype in df.dtypes]), column_no)
    counts = null_counts(df)
    return counts.select(
        "column_name",
        column_no.alias("column_no"),
        data_type.alias("data_type"),
        *counts.columns[1:],
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_count`` and ``duplicate_count``. Nulls compare equal."""
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count", "count(*) AS distinct_count"
        )
        .selectExpr("*", "row_count - distinct_count AS duplicate_count")
    )


def sketch_merge_key() -> Column:
    """Return a bucket key for merging sketches in two stages, so no single task has to merge all of them."""
    return pmod(spark_partition_id(), MERGE_BUCKETS)


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` for each column and for whole records.

    Only fixed-size HyperLogLog sketches are shuffled. Values are hashed first because the sketches ignore empty
    strings. The hash function ignores nulls, so the record hash also includes a null flag for each column.
    """
    quoted_names = [quoted(name) for name in df.columns]
    hashes = df.selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quoted_names
        ),
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in quoted_names)}) AS {quoted(WHOLE_RECORD)}",
    )
    sketches = [
        expr(
            f"struct(count({name}) AS size, hll_sketch_agg({name}, {_SKETCH_BITS}) AS sketch) AS {name}"
        )
        for name in map(quoted, hashes.columns)
    ]
    return summarize_columns(
        hashes.withColumn("_bucket", sketch_merge_key())
        .groupBy("_bucket")
        .agg(*sketches),
        hashes.columns,
        value_count="coalesce(sum({0}.size), 0)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg({0}.sketch))",
    )
