"""Totals per series by calendar year and quarter, formatted for dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from tallymill.functions.dates import format_date
from tallymill.functions.names import column

GRAINS = ("year", "quarter")


def period_totals(
    df: DataFrame,
    date: Column,
    series_col: str,
    value: Column,
    output_col: str = "total",
) -> DataFrame:
    """Sum ``value`` per series for each year and quarter present in the data.

    Returns ``grain``, ``period_start``, ``series_col``, ``period_label`` and ``output_col``, which is 0 if
    all values are null. Rows with a null date are dropped. Years are rolled up from their quarters, so the
    input is scanned and aggregated once and the two grains always reconcile.
    """
    quarterly_df = (
        df.filter(date.isNotNull())
        .groupBy(trunc(date, "quarter").alias("_quarter"), column(series_col))
        .agg(F.sum(value).alias(output_col))
    )
    grain = col("grain")
    period_start = col("period_start")
    label = when(grain == "year", format_date(period_start, "year")).otherwise(
        format_date(period_start, "quarter")
    )
    return (
        quarterly_df.withColumn("grain", explode(lit(list(GRAINS))))
        .groupBy(
            grain,
            expr("trunc(_quarter, grain)").alias("period_start"),
            column(series_col),
        )
        .agg(coalesce(F.sum(column(output_col)), lit(0)).alias(output_col))
        .select(
            grain,
            period_start,
            column(series_col),
            label.alias("period_label"),
            column(output_col),
        )
    )


def pivot_series(
    totals_df: DataFrame, series_col: str, series_names: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot the given series from :func:`period_totals` into ``<name>_total`` columns.

    ``period_no`` numbers the periods chronologically within each grain. A series with no row in a period is null.
    """
    pivoted_df = (
        totals_df.filter(column(series_col).isin(*series_names))
        .groupBy("grain", "period_start", "period_label")
        .agg(
            *(
                F.sum(when(column(series_col) == name, column(value_col))).alias(
                    f"{name}_total"
                )
                for name in series_names
            )
        )
    )
    # There is one row per calendar period, so the window stays small regardless of input size.
    period_no = row_number().over(Window.partitionBy("grain").orderBy("period_start"))
    return pivoted_df.select(
        "grain",
        "period_label",
        period_no.alias("period_no"),
        *(column(f"{name}_total") for name in series_names),
    )
