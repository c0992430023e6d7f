"""Exploratory analysis of phone spec files, from raw input to summary statistics and chart data."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.charts import density_curve, histogram, scatter_points
from tallymill.operators.cleaning import impute_mean
from tallymill.operators.correlation import correlation_matrix
from tallymill.operators.ordering import preview
from tallymill.operators.profiling import duplicate_count, null_counts, schema_profile
from tallymill.operators.quartiles import (
    DESCRIPTION_SCHEMA,
    box_stats,
    describe_numeric,
)
from tallymill.plans.phones.cleaning import EXPLORE_MEASURES, parse_measures
from tallymill.plans.phones.tables import FILE_KEY, spec_records, store_records
from tallymill.sources.encodings import DEFAULT_ENCODINGS
from tallymill.sources.folders import scan_raw_files
from tallymill.sources.local import local_table
from tallymill.sources.raw_csv import split_files
from tallymill.sources.reports import Report, write_reports

# Measures plotted against the USA price.
PRICE_FACTORS = ("weight", "ram_gb", "battery_mah", "screen_size_inches")

_SUMMARY_SCHEMA = f"{DESCRIPTION_SCHEMA}, parsed_count bigint"


def price_points(cleaned_df: DataFrame, first_of: str | None = None) -> DataFrame:
    """Compute scatter points for all price factors against the USA price in one pass, grouped by ``measure_name``."""
    id_cols = ["usa_price", first_of] if first_of else ["usa_price"]
    factor_cols = [name for name in PRICE_FACTORS if name in cleaned_df.columns]
    unpivoted_df = cleaned_df.unpivot(id_cols, factor_cols, "measure_name", "x_value")
    return scatter_points(
        unpivoted_df, "x_value", "usa_price", ["measure_name"], first_of
    )


def run_exploration(
    spark: SparkSession,
    files_path: str,
    out_dir: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Profile, clean and summarise files of any size, and return summary statistics for the nine measures.

    Writes the parsed records to ``out_dir/records`` and each report to a CSV directory in ``out_dir/reports``.
    """
    chunks_df = split_files(scan_raw_files(spark, files_path), encodings)
    records_df = store_records(spec_records(chunks_df), f"{out_dir}/records")
    return explore_records(records_df, EXPLORE_MEASURES, out_dir).drop("parsed_count")


def explore_records(
    records_df: DataFrame, source_cols: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Write reports on the raw records and the measures in ``source_cols``, and return per-measure statistics.

    ``parsed_count`` is a measure's non-null count before imputation.
    """
    spark = records_df.sparkSession
    data_df = records_df.drop(*FILE_KEY)
    measures = list(source_cols)
    reports = {
        "raw_first_records": lambda: preview(records_df, FILE_KEY),
        "raw_columns": lambda: schema_profile(data_df),
        "raw_repeats": lambda: duplicate_count(data_df),
    }
    if not measures:
        write_reports(spark, reports if data_df.columns else {}, f"{out_dir}/reports")
        return local_table(spark, [], _SUMMARY_SCHEMA)
    parsed_df = parse_measures(data_df, (), source_cols)
    cleaned_df = impute_mean(parsed_df, measures)

    @cache
    def build_summary() -> DataFrame:
        counts = dict(
            null_counts(parsed_df).select("column_name", "filled_count").collect()
        )
        stats = {
            row.column_name: row
            for row in describe_numeric(cleaned_df, measures).collect()
        }
        return local_table(
            spark, [(*stats[name], counts[name]) for name in measures], _SUMMARY_SCHEMA
        ).coalesce(1)

    write_reports(
        spark,
        {"summary": build_summary, **reports, **_build_chart_reports(cleaned_df)},
        f"{out_dir}/reports",
    )
    return build_summary()


def _build_chart_reports(cleaned_df: DataFrame) -> dict[str, Report]:
    """Build the chart reports whose required measures are present in ``cleaned_df``."""
    measures = cleaned_df.columns
    charts = {
        "correlations": lambda: correlation_matrix(cleaned_df, measures).coalesce(1)
    }
    if "weight" in measures:
        charts["weight_histogram"] = lambda: histogram(cleaned_df, "weight")
        charts["weight_density"] = lambda: density_curve(cleaned_df, "weight")
    if "usa_price" in measures:
        charts["usa_price_box"] = lambda: box_stats(cleaned_df, "usa_price")
        if any(name in measures for name in PRICE_FACTORS):
            charts["usa_price_points"] = lambda: price_points(cleaned_df)
    return charts
