"""Inserts and deletes for a stored table with auto-incrementing IDs that are never reused.

The ID high-water mark is a table property, committed together with the rows. The maximum stored ID is not
enough: if that row were deleted, the next insert would reuse its ID.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallymill.functions.names import column
from tallymill.operators.constraints import RowRule, first_violation
from tallymill.operators.ordering import SortOrder, add_row_numbers
from tallymill.sources.stored_table import Properties, StoredTable

HIGHEST_ID_PROPERTY = "highest_id"


def highest_id(table: StoredTable, id_column: str) -> int:
    """Return the table's ID high-water mark, or 0 if it has never contained an ID."""
    high_water_mark = table.properties().get(HIGHEST_ID_PROPERTY)
    return (
        _get_max_id(table.read(), id_column)
        if high_water_mark is None
        else high_water_mark
    )


def seed_table(table: StoredTable, df: DataFrame, id_column: str) -> None:
    """Load the initial rows, preserving their IDs. Do nothing if the table is already initialized."""
    if HIGHEST_ID_PROPERTY not in table.properties():
        table.change(
            add=df, properties={HIGHEST_ID_PROPERTY: _get_max_id(df, id_column)}
        )


def assign_next_ids(
    table: StoredTable, df: DataFrame, id_column: str, order: SortOrder
) -> tuple[DataFrame, Properties]:
    """Assign sequential IDs above the high-water mark and return the rows and updated table properties.

    The IDs are not reserved until the properties are committed.
    """
    high_water_mark = highest_id(table, id_column)
    numbered = add_row_numbers(df, order, id_column, start=high_water_mark + 1)
    return numbered, {HIGHEST_ID_PROPERTY: high_water_mark + numbered.count()}


def append_with_ids(
    table: StoredTable,
    df: DataFrame,
    id_column: str,
    order: SortOrder,
    rules: Mapping[str, RowRule],
) -> DataFrame:
    """Append and return the rows that pass all ``rules``, with new sequential IDs assigned in ``order``."""
    numbered, properties = assign_next_ids(
        table, df.filter(first_violation(rules).isNull()), id_column, order
    )
    table.change(add=numbered, properties=properties)
    return numbered


def delete_by_key(table: StoredTable, keys: DataFrame, id_column: str) -> None:
    """Delete the rows whose ID is in ``keys``. Null, unmatched and duplicate keys are tolerated."""
    table.change(
        remove=keys, properties={HIGHEST_ID_PROPERTY: highest_id(table, id_column)}
    )


def _get_max_id(df: DataFrame, id_column: str) -> int:
    return df.agg(coalesce(F.max(column(id_column)), lit(0))).first()[0]
