"""Reports over the units and personnel tables.

String comparisons are exact, rows are not deduplicated, and a null unit id never matches in a join. The
assignment date is parsed from the ISO date prefix of ``date_assigned``; unparseable values become null.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    trunc,
    try_divide,
)

from tallymill.functions.dates import (
    is_date_after,
    is_date_between,
    format_date,
    parse_date_prefix,
)
from tallymill.functions.evaluation import prevent_filter_pushdown
from tallymill.functions.text import like
from tallymill.operators import relations
from tallymill.operators.ordering import add_row_numbers, top_k, top_k_per_group
from tallymill.operators.periods import period_totals

# Default filter values, thresholds and limits for the standard reports.
DRIVER_POSITION = "Водій"
MANAGER_PATTERN = "%Менеджер%"
CAPITAL = "Київ"
EASTERN_TOWNS = ("Харків", "Дніпро")
HIGH_SUPPLY_THRESHOLD = 1500
RECENT_AFTER = datetime.date(2022, 3, 1)
FIRST_HALF_2022 = (datetime.date(2022, 1, 1), datetime.date(2022, 6, 30))
TOP_UNITS_LIMIT = 3
SENIOR_EMPLOYEES_LIMIT = 5

_EMPLOYEE_COLUMNS = ("employee_id", "employee_name", "job_position")


def _assigned_date() -> Column:
    return parse_date_prefix(col("date_assigned"))


@dataclass(frozen=True)
class LogisticsReports:
    """Logistics reports, one per method. Reports with a ``row_no`` column are ordered by it."""

    units: DataFrame
    personnel: DataFrame

    def all_logistics_units(self) -> DataFrame:
        """Return all rows of the units table."""
        return self.units

    def all_personnel(self) -> DataFrame:
        """Return all rows of the personnel table."""
        return self.personnel

    def high_supply_units(self, threshold: int = HIGH_SUPPLY_THRESHOLD) -> DataFrame:
        """Return units with supplies strictly above ``threshold``."""
        return self.units.filter(col("supplies_available") > threshold)

    def eastern_units(self, towns: Sequence[str] = EASTERN_TOWNS) -> DataFrame:
        """Return units based in one of ``towns``."""
        return self.units.filter(col("base_location").isin(*towns))

    def top_supply_units(self, k: int = TOP_UNITS_LIMIT) -> DataFrame:
        """Return the top ``k`` units by available supplies; the other columns break ties."""
        order_by = [desc("supplies_available"), "unit_id", "unit_name", "base_location"]
        return top_k(self.units, order_by, k)

    def average_supplies(self) -> DataFrame:
        """Return the average supplies across all units, ignoring nulls."""
        return self.units.agg(avg("supplies_available").alias("average_supplies"))

    def drivers(self, position: str = DRIVER_POSITION) -> DataFrame:
        """Return employees whose position is exactly ``position``."""
        return self.personnel.filter(col("job_position") == position)

    def managers(self, pattern: str = MANAGER_PATTERN) -> DataFrame:
        """Return employees whose position matches a LIKE pattern."""
        return self.personnel.filter(like(col("job_position"), pattern))

    def recent_employees(self, cutoff_date: datetime.date = RECENT_AFTER) -> DataFrame:
        """Return employees assigned strictly after ``cutoff_date``."""
        return self.personnel.filter(is_date_after(col("date_assigned"), cutoff_date))

    def assigned_between(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Return employees assigned from ``start_date`` to ``end_date`` inclusive, numbered in date order."""
        in_range = self.personnel.filter(
            is_date_between(col("date_assigned"), start_date, end_date)
        )
        # Every remaining value starts with an ISO date, so lexicographic order is chronological.
        return add_row_numbers(
            in_range, ["date_assigned", *_EMPLOYEE_COLUMNS, "unit_id"]
        )

    def first_half_2022_employees(self) -> DataFrame:
        """Return employees assigned from January to June 2022."""
        return self.assigned_between(*FIRST_HALF_2022)

    def senior_employees(self, k: int = SENIOR_EMPLOYEES_LIMIT) -> DataFrame:
        """Return the first ``k`` employees by assignment date. Null dates sort first."""
        return top_k(
            self.personnel,
            [_assigned_date(), *_EMPLOYEE_COLUMNS, "unit_id", "date_assigned"],
            k,
        )

    def positions_count(self) -> DataFrame:
        """Return the headcount per position in descending order."""
        counts = relations.count_by(self.personnel, ["job_position"], "employee_count")
        return add_row_numbers(counts, [desc("employee_count"), desc("job_position")])

    def employees_by_month(self) -> DataFrame:
        """Count assignments per month in chronological order, with null dates grouped in the first row."""
        month = format_date(col("date_assigned"), "month").alias("assigned_month")
        # With one row per calendar month, the unpartitioned window stays small regardless of table size.
        row_no = row_number().over(Window.orderBy("assigned_month")).cast("long")
        return relations.count_by(self.personnel, [month], "employee_count").withColumn(
            "row_no", row_no
        )

    def employees_with_units(self) -> DataFrame:
        """Return employees that have a matching unit, with that unit's name and base location."""
        joined = relations.join_parents(self.personnel, self.units, "unit_id")
        return joined.select(*_EMPLOYEE_COLUMNS, "unit_name", "base_location")

    def capital_employees(self, town: str = CAPITAL) -> DataFrame:
        """Return employees of units based in ``town``."""
        joined = relations.join_parents(
            self.personnel, self.units, "unit_id", col("base_location") == town
        )
        return joined.select(*_EMPLOYEE_COLUMNS, "base_location")

    def employees_in_low_supply_units(self) -> DataFrame:
        """Return employees of units whose supplies are below the average across all units."""
        joined = relations.join_below_average_parents(
            self.personnel, self.units, "unit_id", "supplies_available"
        )
        return joined.select(*_EMPLOYEE_COLUMNS, "unit_name", "supplies_available")

    def employees_per_unit(self) -> DataFrame:
        """Count employees with a non-null id per unit, in descending order, including unstaffed units."""
        employees_with_id = self.personnel.filter(col("employee_id").isNotNull())
        counts = relations.count_children(
            self.units, employees_with_id, "unit_id", "unit_name", "employee_count"
        )
        return add_row_numbers(
            counts, [desc("employee_count"), desc("unit_id"), desc("unit_name")]
        )

    def units_with_employee_count(self) -> DataFrame:
        """Return each unit row with its headcount, supplies and base location."""
        units_with_counts = relations.with_child_count(
            self.units, self.personnel, "unit_id", "employee_count"
        )
        return units_with_counts.select(
            "unit_name", "employee_count", "supplies_available", "base_location"
        )

    def units_with_employee_names(self) -> DataFrame:
        """Return each unit with its headcount and its employee names concatenated in id order."""
        return self._name_lists(relations.list_children)

    def unit_employee_name_pieces(self) -> DataFrame:
        """Return each unit's employee names in consecutive chunks, for lists too large for a single value."""
        chunks = self._name_lists(relations.child_list_pieces)
        return chunks.select(
            "unit_id", "unit_name", "piece_no", "employee_count", "employee_names"
        )

    def units_without_employees(self) -> DataFrame:
        """Return units with no assigned employees."""
        return relations.childless_parents(self.units, self.personnel, "unit_id")

    def senior_employees_per_unit(self, k: int = SENIOR_EMPLOYEES_LIMIT) -> DataFrame:
        """Return the ``k`` longest-serving employees per existing unit, excluding null assignment dates."""
        order_by = ["assigned_day", "employee_id", "employee_name"]
        seniors = top_k_per_group(self._with_known_day(), ["unit_id"], order_by, k)
        return seniors.join(
            self.units.select("unit_id").distinct(), "unit_id", "left_semi"
        ).select("unit_id", "row_no", "employee_id", "employee_name", "assigned_day")

    def staffing_by_base(self) -> DataFrame:
        """Aggregate unit counts, supplies, headcount and supplies per employee by base location."""
        return (
            relations.with_child_count(
                self.units, self.personnel, "unit_id", "headcount"
            )
            .groupBy("base_location")
            .agg(
                count("*").alias("unit_count"),
                count_if(col("headcount") == 0).alias("unstaffed_units"),
                coalesce(F.sum("supplies_available"), lit(0)).alias("total_supplies"),
                F.sum("headcount").alias("employee_count"),
            )
            .withColumn(
                "supplies_per_employee", try_divide("total_supplies", "employee_count")
            )
        )

    def assignments_by_base_and_period(self) -> DataFrame:
        """Count assignments per base location by year and by quarter, aggregating personnel before the join."""
        quarter = trunc("assigned_day", "quarter").alias("quarter")
        counts_per_unit = relations.count_by(
            self._with_known_day(), ["unit_id", quarter], "assigned"
        )
        joined = relations.join_parents(counts_per_unit, self.units, "unit_id")
        return period_totals(
            joined, col("quarter"), "base_location", col("assigned"), "employee_count"
        )

    def _with_known_day(self) -> DataFrame:
        return self.personnel.withColumn(
            "assigned_day", prevent_filter_pushdown(_assigned_date())
        ).dropna(subset="assigned_day")

    def _name_lists(self, aggregate_fn: Callable[..., DataFrame]) -> DataFrame:
        name_lists = aggregate_fn(
            self.units,
            self.personnel,
            "unit_id",
            "unit_name",
            "employee_id",
            "employee_name",
        )
        return name_lists.withColumnsRenamed(
            {"child_count": "employee_count", "child_values": "employee_names"}
        )
