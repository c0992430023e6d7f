"""Quote and normalize column names, since file headers can contain dots, spaces and parentheses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, translate


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quoted(name))


def snake_case(header: Column) -> Column:
    """A file header as a column name: ``Launched Price (USA)`` becomes ``launched_price_usa``."""
    return translate(lower(header), " ()", "_")
