"""The report batch: from two CSV inputs to stored tables and the twenty standing reports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.parallel import run_concurrently
from tallymill.plans.logistics.reports import LogisticsReports
from tallymill.plans.logistics.tables import PERSONNEL, UNITS, load_csv, open_table
from tallymill.sources.csv import csv_sink
from tallymill.sources.local import local_table
from tallymill.sources.parquet import Table
from tallymill.sources.reports import STATUS_SCHEMA, error_text, export_reports

STANDARD_REPORTS = (
    LogisticsReports.all_logistics_units,
    LogisticsReports.all_personnel,
    LogisticsReports.employees_per_unit,
    LogisticsReports.drivers,
    LogisticsReports.high_supply_units,
    LogisticsReports.recent_employees,
    LogisticsReports.employees_with_units,
    LogisticsReports.positions_count,
    LogisticsReports.top_supply_units,
    LogisticsReports.capital_employees,
    LogisticsReports.average_supplies,
    LogisticsReports.first_half_2022_employees,
    LogisticsReports.employees_by_month,
    LogisticsReports.units_with_employee_count,
    LogisticsReports.managers,
    LogisticsReports.eastern_units,
    LogisticsReports.senior_employees,
    LogisticsReports.units_with_employee_names,
    LogisticsReports.employees_in_low_supply_units,
    LogisticsReports.units_without_employees,
)

_log = logging.getLogger(__name__)


def run_report_batch(
    spark: SparkSession,
    units_csv: str,
    personnel_csv: str,
    out_dir: str,
    extra_sql: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load both inputs into ``out_dir/tables`` and write every standing report to ``out_dir/reports``.

    Returns a status row per report, also written to ``out_dir/status``. Nothing that fails stops the rest:
    a failed load adds a status row of its own, and the reports then run on the table's earlier rows.
    ``extra_sql`` names further reports, in Spark SQL over the views ``logistics_units`` and
    ``logistics_personnel``.
    """

    def load(table: Table, csv_path: str) -> tuple[str, None, str] | None:
        try:
            load_csv(spark, table, csv_path, f"{out_dir}/tables")
        except Exception as error:
            _log.exception("loading %s failed", table.name)
            return f"load {table.name}", None, error_text(error)
        return None

    loads = run_concurrently(
        spark,
        [partial(load, UNITS, units_csv), partial(load, PERSONNEL, personnel_csv)],
    )
    failed_loads = local_table(spark, filter(None, loads), STATUS_SCHEMA)

    units, personnel = (
        open_table(spark, table, f"{out_dir}/tables").read()
        for table in (UNITS, PERSONNEL)
    )
    loaded = LogisticsReports(units, personnel)
    reports = {report.__name__: partial(report, loaded) for report in STANDARD_REPORTS}
    if extra_sql:
        units.createOrReplaceTempView(UNITS.name)
        personnel.createOrReplaceTempView(PERSONNEL.name)
        reports |= extra_sql
    status = failed_loads.union(export_reports(spark, reports, f"{out_dir}/reports"))
    csv_sink(status.coalesce(1), f"{out_dir}/status")
    return status
