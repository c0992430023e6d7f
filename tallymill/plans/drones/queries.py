"""Named queries over ``drone_reports``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.periods import pivot_series
from tallymill.plans.drones.dashboard import (
    DRONE_REPORTS,
    MAIN_SERIES,
    run_dashboard,
    usage_totals,
)
from tallymill.scratch import scratch_path
from tallymill.streaming.drone_totals import DroneTotalsStream


def drone_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's yearly and quarterly datasets and return their rows."""
    return run_dashboard(
        spark, DRONE_REPORTS.path(data_dir), scratch_path(spark, "dashboard")
    )


def drone_series_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the yearly and quarterly totals of the two main series into columns for the bar chart."""
    totals = usage_totals(DRONE_REPORTS.read(spark, data_dir))
    return pivot_series(totals, "series_name", MAIN_SERIES, "total_count")


def drone_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available reports as a stream and return the quarterly totals."""
    job = DroneTotalsStream(spark, scratch_path(spark, "drone-totals"))
    return job.catch_up(DRONE_REPORTS.stream(spark, DRONE_REPORTS.path(data_dir)))
