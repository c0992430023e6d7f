"""Aggregate usage reports by series and period. Reports are delivered at least once and often arrive late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.periods import period_totals
from tallymill.scratch import checkpoint
from tallymill.sources.parquet import Table
from tallymill.sources.reports import write_reports

DRONE_REPORTS = Table(
    "drone_reports",
    "report_id bigint, reported_at timestamp_ntz, used_on date, series_name string, drone_count bigint",
)

MAIN_SERIES = ("amber", "cobalt")


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep batch or streaming reports with a usage date and a series. Redeliveries yield identical rows."""
    valid_reports = reports.filter(
        col("used_on").isNotNull() & col("series_name").isNotNull()
    )
    return valid_reports.select("report_id", "used_on", "series_name", "drone_count")


def usage_totals(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and sum drone counts per series by year and quarter of the usage date."""
    deduplicated = filter_valid_reports(reports).distinct()
    return period_totals(
        deduplicated, col("used_on"), "series_name", col("drone_count"), "total_count"
    )


def run_dashboard(spark: SparkSession, reports_path: str, out_dir: str) -> DataFrame:
    """Overwrite the CSV datasets ``out_dir/yearly`` and ``out_dir/quarterly`` and return the rows of both."""
    totals = checkpoint(usage_totals(DRONE_REPORTS.scan(spark, reports_path)))

    def get_sorted_totals(grain: str) -> DataFrame:
        return (
            totals.filter(col("grain") == grain)
            .drop("grain")
            .orderBy("period_start", "series_name")
        )

    datasets = {
        "yearly": partial(get_sorted_totals, "year"),
        "quarterly": partial(get_sorted_totals, "quarter"),
    }
    write_reports(spark, datasets, out_dir)
    return totals
