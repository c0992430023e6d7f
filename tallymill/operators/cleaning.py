"""Missing-value handling and deduplication. The library always represents missing values as null."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct
from pyspark.sql.types import NumericType, StringType

from tallymill.functions.names import column, quoted
from tallymill.operators.profiling import summarize_columns
from tallymill.parallel import run_concurrently
from tallymill.sources.local import local_table

FillValues = Mapping[str, float | str]

_DATA_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}

# Clamp the mean: rounding error can push it outside the column's range, so imputing would make a constant column vary.
MEAN_SQL = "double(least(greatest(avg({0}), min({0})), max({0})))"


def select_columns(
    df: DataFrame,
    contains: str = "",
    kind: Literal["numeric", "text"] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Select the columns that match every given filter: name substring ``contains``, type ``kind`` and ``names``."""
    selected_cols = [
        field.name
        for field in df.schema
        if contains in field.name
        and (kind is None or isinstance(field.dataType, _DATA_TYPES_BY_KIND[kind]))
        and (names is None or field.name in names)
    ]
    return df.select(*map(quoted, selected_cols))


def sentinels_to_null(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Replace NaN, and strings that exactly match one of ``sentinels``, with null."""
    return df.replace(list(sentinels), None).replace(float("nan"), None)


def count_row_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in columns)])
    )


def filter_missing(
    df: DataFrame, columns: Sequence[str], keep: bool = False
) -> DataFrame:
    """Drop rows with a null in any of ``columns``, or return only those rows if ``keep`` is true."""
    return df.filter(
        count_row_nulls(columns) > 0 if keep else count_row_nulls(columns) == 0
    )


def drop_duplicate_rows(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the smallest key. Nulls compare equal.

    Uses an aggregation instead of a window so that duplicates are combined map-side, before the shuffle.
    """
    if not key:
        return df.distinct()
    grouped = df.groupBy(*(quoted(name) for name in df.columns if name not in key))
    if len(key) == 1:
        # A single numeric key allows hash aggregation, whereas min() over a struct requires a sort.
        deduplicated_df = grouped.agg(F.min(column(key[0])).alias(key[0]))
    else:
        deduplicated_df = grouped.agg(
            F.min(struct(*map(quoted, key))).alias("_first")
        ).select("*", "_first.*")
    return deduplicated_df.select(*map(quoted, df.columns))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting all-null columns."""
    means = summarize_columns(df, columns, mean=MEAN_SQL).collect()
    return {name: mean for name, mean in means if mean is not None}


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each text column, omitting all-null columns. Ties go to the first in code point order."""
    return dict(_compute_modes(df, columns).collect())


def learn_fill_values(df: DataFrame) -> FillValues:
    """Compute imputation values: the mean for numeric columns and the mode for text columns."""
    numeric_cols, text_cols = (
        select_columns(df, kind=kind).columns for kind in _DATA_TYPES_BY_KIND
    )
    means, modes = run_concurrently(
        df.sparkSession,
        [lambda: column_means(df, numeric_cols), lambda: column_modes(df, text_cols)],
    )
    return means | modes


def fill_value_report(df: DataFrame) -> DataFrame:
    """Report :func:`learn_fill_values` per column as ``fill_number`` or ``fill_text``, with ``missing_count``."""
    numeric_cols, text_cols = (
        select_columns(df, kind=kind).columns for kind in _DATA_TYPES_BY_KIND
    )
    null_count_sql = "count_if({0} IS NULL)"
    numeric_df = summarize_columns(
        df, numeric_cols, missing_count=null_count_sql, fill_number=MEAN_SQL
    )
    text_df = summarize_columns(df, text_cols, missing_count=null_count_sql).join(
        _compute_modes(df, text_cols), "column_name", "left"
    )
    return numeric_df.unionByName(text_df, allowMissingColumns=True)


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Fill nulls in each column named in ``fill_values``. A column filled with a mean becomes a double."""
    return df.withColumns(
        {
            name: coalesce(column(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric columns with the column mean. All-null columns stay null."""
    return fill_missing(df, column_means(df, columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in text columns with the column mode. All-null columns stay null."""
    return fill_missing(df, column_modes(df, columns))


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute modes from value counts, because Spark's ``mode`` would hold all distinct values in one task."""
    if not columns:
        return local_table(df.sparkSession, [], "column_name string, fill_text string")
    return (
        df.unpivot([], list(map(quoted, columns)), "column_name", "text")
        .filter("text IS NOT NULL")
        .groupBy("column_name", "text")
        .count()
        .groupBy("column_name")
        .agg(expr("min(struct(-count, text)).text AS fill_text"))
    )
