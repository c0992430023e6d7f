"""Joins and aggregations over a parent table and its child table.

Join keys may be duplicated, unmatched or null: null keys never match, and duplicate rows on either side
are each counted. Children are aggregated before the join, so a skewed parent key costs no more than any
other. When all pairs are needed, Spark broadcasts the parents if they are small enough; otherwise adaptive
query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from tallymill.functions.names import column
from tallymill.operators.ordering import add_row_numbers, sort_with_range_partitioning
from tallymill.operators.skew import is_below_broadcast_threshold, salted_lookup_join
from tallymill.scratch import materialize

CHILDREN_PER_CHUNK = 8192


def join_parents(
    child: DataFrame, parent: DataFrame, on: str, parent_filter: Column | None = None
) -> DataFrame:
    """Inner-join children to their parents, optionally restricted to parents matching ``parent_filter``.

    If the filtered parents are too large to broadcast but their keys are not, a semi join drops the unmatched
    children before the shuffle.
    """
    if parent_filter is None:
        return child.join(parent, on)
    filtered_parents = parent.filter(parent_filter)
    if not is_below_broadcast_threshold(filtered_parents):
        keys = materialize(filtered_parents.select(column(on)).distinct())
        if is_below_broadcast_threshold(keys):
            child = child.join(keys, on, "left_semi")
    return child.join(filtered_parents, on)


def join_below_average_parents(
    child: DataFrame, parent: DataFrame, on: str, measure_col: str
) -> DataFrame:
    """Join children to parents whose ``measure_col`` is strictly below the mean of all parents, even childless ones."""
    mean = parent.select(avg(column(measure_col))).scalar()
    return join_parents(child, parent, on, column(measure_col) < mean)


def childless_parents(parent: DataFrame, child: DataFrame, on: str) -> DataFrame:
    """Return the parent rows with no matching child."""
    return _join_summary(parent, child.select(column(on)).distinct(), on, "left_anti")


def with_child_count(
    parent: DataFrame, child: DataFrame, on: str, output_col: str = "child_count"
) -> DataFrame:
    """Add a child count to every parent row. Parents without children get 0 rather than null."""
    joined = _join_summary(
        parent, count_by(child, [column(on)], output_col), on, "left"
    )
    return joined.withColumn(output_col, coalesce(column(output_col), lit(0)))


def count_children(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    label: str,
    output_col: str = "child_count",
) -> DataFrame:
    """Count the parent-child pairs for each distinct parent key and label, including zero counts."""
    counts = with_child_count(
        parent.select(column(on), column(label)), child, on, output_col
    )
    return counts.groupBy(column(on), column(label)).agg(
        F.sum(column(output_col)).alias(output_col)
    )


def child_list_pieces(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    label: str,
    child_id: str,
    value: str,
    sep: str = ", ",
) -> DataFrame:
    """Return the lists from :func:`list_children`, split into consecutive chunks of at most 8,192 pairs.

    ``piece_no`` numbers each list's chunks from 1, and a childless parent has one empty chunk. Chunk boundaries
    depend only on the data. Use this when a list may exceed the 2 GB limit for a single value.
    """
    parents = count_by(parent, [column(on), column(label)], "_copies")
    numbered = add_row_numbers(
        _select_child_values(child, on, child_id, value),
        [column(on), "_id", "_value"],
        "_row",
    )
    child_stats = numbered.groupBy(column(on)).agg(
        F.min("_row").alias("_first_row"), count("*").alias("_children")
    )
    copy_counts = parents.groupBy(column(on)).agg(
        collect_set("_copies").alias("_variants")
    )
    joined = salted_lookup_join(
        numbered,
        materialize(child_stats.join(copy_counts, on)),
        on,
        "_children",
        col("_row"),
    )

    # A child takes one list position per copy of its parent, and those positions may span a chunk boundary.
    size = CHILDREN_PER_CHUNK
    chunk_entries = (
        joined.withColumn("_copies", explode("_variants"))
        .selectExpr(
            "*",
            "(_row - _first_row) * _copies AS _start",
            "(_row - _first_row + 1) * _copies AS _end",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_start div {size} + 1, (_end - 1) div {size} + 1)) AS piece_no",
        )
        .selectExpr(
            "*",
            f"int(least(_end, piece_no * {size}) - greatest(_start, (piece_no - 1) * {size})) AS _times",
        )
        .withColumn(
            "_text",
            _array_join_or_null(
                array_compact(array_repeat("_value", col("_times"))), sep
            ),
        )
    )
    chunks = chunk_entries.groupBy(column(on), "_copies", "piece_no").agg(
        expr("sum(_times) FILTER (WHERE _id IS NOT NULL) AS child_count"),
        _array_join_or_null(_collect_sorted("_text", "_row"), sep).alias(
            "child_values"
        ),
    )
    return (
        parents.join(chunks, [on, "_copies"], "left")
        .drop("_copies")
        .fillna({"piece_no": 1, "child_count": 0})
    )


def list_children(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    label: str,
    child_id: str,
    value: str,
    sep: str = ", ",
) -> DataFrame:
    """Concatenate the child values into one delimited string per distinct parent key and label.

    ``child_count`` counts the pairs with a non-null child ID. ``child_values`` is ordered by that ID (nulls first),
    then by value, and is null if there are no values. Short lists are shuffled only once. Long lists are sorted
    across many tasks, so the final task only concatenates the sorted runs.
    """
    parents = count_by(parent, [column(on), column(label)], "_copies")
    entries = _select_child_values(child, on, child_id, value)
    list_lengths = count_by(entries, [column(on)], "_length")
    hot_keys = materialize(
        list_lengths.filter(col("_length") > CHILDREN_PER_CHUNK).drop("_length")
    )
    list_aggs = count("_id").alias("_children"), _collect_sorted("_value", "_id").alias(
        "_values"
    )
    short_lists = (
        entries.join(hot_keys, on, "left_anti")
        .repartition(column(on))
        .groupBy(column(on))
        .agg(*list_aggs)
    )
    long_lists = (
        sort_with_range_partitioning(
            entries.join(hot_keys, on, "left_semi"), [column(on), "_id", "_value"]
        )
        .withColumn(
            "_run", expr(f"monotonically_increasing_id() div {CHILDREN_PER_CHUNK}")
        )
        .groupBy(column(on), "_run")
        .agg(*list_aggs)
        .groupBy(column(on))
        .agg(
            F.sum("_children").alias("_children"),
            flatten(_collect_sorted("_values", "_run")).alias("_values"),
        )
    )
    joined = (
        parents.join(hot_keys, on, "left_anti")
        .join(short_lists, on, "left")
        .union(parents.join(long_lists, on))
    )
    # Each duplicate parent row matches every child, so repeat each value once per copy.
    values = col("_values")
    copies = col("_copies")
    repeated = flatten(transform(values, lambda x: array_repeat(x, copies.cast("int"))))
    return joined.select(
        column(on),
        column(label),
        coalesce(col("_children") * copies, lit(0)).alias("child_count"),
        _array_join_or_null(when(copies == 1, values).otherwise(repeated), sep).alias(
            "child_values"
        ),
    )


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct key. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def _join_summary(
    parent: DataFrame, summary: DataFrame, on: str, how: str
) -> DataFrame:
    """Join ``parent`` to a summary that was just grouped by ``on``.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Wrapping the join key in a
    struct forces Spark to reshuffle the small summary instead of reusing its partitioning.
    """
    keyed_summary = (
        summary.filter(column(on).isNotNull())
        .withColumn("_key", struct(column(on)))
        .drop(on)
    )
    return parent.join(keyed_summary, struct(column(on)) == col("_key"), how).drop(
        "_key"
    )


def _select_child_values(
    child: DataFrame, on: str, child_id: str, value: str
) -> DataFrame:
    keyed_children = child.filter(column(on).isNotNull())
    return keyed_children.select(
        column(on), column(child_id).alias("_id"), column(value).alias("_value")
    )


def _collect_sorted(value: str, order_by: str) -> Column:
    """Collect the non-null values into an array, sorted by ``order_by`` and then by value."""
    return expr(
        f"sort_array(collect_list(struct({order_by}, {value})) FILTER (WHERE {value} IS NOT NULL)).{value}"
    )


def _array_join_or_null(values: Column, sep: str) -> Column:
    return when(F.size(values) > 0, array_join(values, sep))
