"""The two logistics tables. Both are loaded from CSV, so keys may be null, duplicated or orphaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.constraints import (
    ForeignKey,
    NotNull,
    Rule,
    Unique,
    check_constraints,
)
from tallymill.sources.csv import csv_scan, csv_sink
from tallymill.sources.parquet import Table
from tallymill.sources.stored_table import StoredTable

UNITS = Table(
    "logistics_units",
    "unit_id bigint, unit_name string, supplies_available bigint, base_location string",
)
PERSONNEL = Table(
    "logistics_personnel",
    "employee_id bigint, employee_name string, job_position string, unit_id bigint, date_assigned string",
)

# Maps alternative CSV headers to canonical column names.
HEADER_ALIASES = {
    "Logistics_Unit_ID": "unit_id",
    "Logistics_Unit_Name": "unit_name",
    "Supplies_Available": "supplies_available",
    "Base_Location": "base_location",
    "ID": "employee_id",
    "Name": "employee_name",
    "Position": "job_position",
    "Date_Assigned": "date_assigned",
}


def open_table(spark: SparkSession, table: Table, tables_dir: str) -> StoredTable:
    """Open ``table`` under ``tables_dir``, creating an empty table if it does not exist."""
    return StoredTable(spark, f"{tables_dir}/{table.name}").create(table.schema)


def load_csv(
    spark: SparkSession, table: Table, csv_path: str, tables_dir: str
) -> DataFrame:
    """Overwrite the stored table from CSV without validation and return its new contents."""
    stored_table = open_table(spark, table, tables_dir)
    stored_table.replace(
        csv_scan(spark, csv_path, table.schema, aliases=HEADER_ALIASES)
    )
    return stored_table.read()


def export_csv(df: DataFrame, table: Table, csv_path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back. Empty strings become null; all other values are preserved."""
    csv_sink(df, csv_path)
    return csv_scan(df.sparkSession, csv_path, table.schema, missing_markers=())


def constraint_violations(units_df: DataFrame, personnel_df: DataFrame) -> DataFrame:
    """Count violations of the primary key, non-null name and personnel-to-unit foreign key constraints."""

    def check_table(
        table: Table, df: DataFrame, key_col: str, name_col: str, **extra_rules: Rule
    ) -> DataFrame:
        rules = {
            "key_missing": NotNull(key_col),
            "key_repeated": Unique(key_col),
            "name_missing": NotNull(name_col),
        }
        return check_constraints(df, rules | extra_rules).select(
            lit(table.name).alias("table_name"), "*"
        )

    unit_fk = ForeignKey("unit_id", units_df, "unit_id")
    return check_table(UNITS, units_df, "unit_id", "unit_name").union(
        check_table(
            PERSONNEL,
            personnel_df,
            "employee_id",
            "employee_name",
            unit_unknown=unit_fk,
        )
    )
