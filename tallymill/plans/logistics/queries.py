"""Named queries over ``logistics_units`` and ``logistics_personnel``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.logistics.reports import LogisticsReports
from tallymill.plans.logistics.tables import (
    PERSONNEL,
    UNITS,
    constraint_violations,
    export_csv,
)
from tallymill.scratch import scratch_path
from tallymill.streaming.unit_headcount import UnitHeadcountStream


def _load_reports(spark: SparkSession, data_dir: str) -> LogisticsReports:
    return LogisticsReports(
        UNITS.read(spark, data_dir), PERSONNEL.read(spark, data_dir)
    )


def logistics_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in both tables."""
    return constraint_violations(
        UNITS.read(spark, data_dir), PERSONNEL.read(spark, data_dir)
    )


def logistics_personnel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the personnel table to CSV and read it back."""
    return export_csv(
        PERSONNEL.read(spark, data_dir),
        PERSONNEL,
        scratch_path(spark, "personnel-export"),
    )


def all_logistics_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the units table."""
    return _load_reports(spark, data_dir).all_logistics_units()


def all_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the personnel table."""
    return _load_reports(spark, data_dir).all_personnel()


def high_supply_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with more than 1500 supplies."""
    return _load_reports(spark, data_dir).high_supply_units()


def eastern_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units based in either of the two eastern towns."""
    return _load_reports(spark, data_dir).eastern_units()


def top_supply_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three units by available supplies."""
    return _load_reports(spark, data_dir).top_supply_units()


def average_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average supplies across all units."""
    return _load_reports(spark, data_dir).average_supplies()


def drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose position is driver."""
    return _load_reports(spark, data_dir).drivers()


def managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose position contains the word for manager."""
    return _load_reports(spark, data_dir).managers()


def recent_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees assigned after 1 March 2022."""
    return _load_reports(spark, data_dir).recent_employees()


def first_half_2022_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees assigned from January to June 2022, ordered by assignment date."""
    return _load_reports(spark, data_dir).first_half_2022_employees()


def senior_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five employees by assignment date."""
    return _load_reports(spark, data_dir).senior_employees()


def positions_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount per position in descending order."""
    return _load_reports(spark, data_dir).positions_count()


def employees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments per month."""
    return _load_reports(spark, data_dir).employees_by_month()


def employees_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their unit's name and base location."""
    return _load_reports(spark, data_dir).employees_with_units()


def capital_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees of units based in the capital."""
    return _load_reports(spark, data_dir).capital_employees()


def employees_in_low_supply_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees of units with below-average supplies."""
    return _load_reports(spark, data_dir).employees_in_low_supply_units()


def employees_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount per unit in descending order."""
    return _load_reports(spark, data_dir).employees_per_unit()


def units_with_employee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit with its headcount, supplies and base location."""
    return _load_reports(spark, data_dir).units_with_employee_count()


def units_with_employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit with its headcount and concatenated employee names."""
    return _load_reports(spark, data_dir).units_with_employee_names()


def unit_employee_name_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's employee names in consecutive chunks, which scales to units of any size."""
    return _load_reports(spark, data_dir).unit_employee_name_pieces()


def units_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with no assigned employees."""
    return _load_reports(spark, data_dir).units_without_employees()


def senior_employees_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest-serving employees per unit."""
    return _load_reports(spark, data_dir).senior_employees_per_unit()


def staffing_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit counts, supplies and headcount by base location."""
    return _load_reports(spark, data_dir).staffing_by_base()


def assignments_by_base_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments per base location by year and by quarter."""
    return _load_reports(spark, data_dir).assignments_by_base_and_period()


def unit_headcount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available personnel records as a stream and return the headcount per unit."""
    job = UnitHeadcountStream(
        spark, scratch_path(spark, "headcounts"), UNITS.read(spark, data_dir)
    )
    return job.catch_up(PERSONNEL.stream(spark, PERSONNEL.path(data_dir)))
