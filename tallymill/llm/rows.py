"""Helpers for adding computed columns to a DataFrame of texts, regardless of the rest of its schema."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallymill
from tallymill.functions.names import column

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tallymill)

_ROWS_PER_BATCH = 256


def text_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def unused_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex[:8]}"


def add_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[..., tuple],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each row's ``input_cols`` and add the results as the columns in ``schema_ddl``.

    Only the inputs are serialized to Python, so column pruning and predicate pushdown still apply to other columns.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                arguments = [
                    values.to_pylist()
                    for values in batch.slice(start, _ROWS_PER_BATCH).flatten()
                ]
                yield pa.array(list(map(compute, *arguments)), arrow_type)

    result = arrow_udf(compute_batches, schema)(
        struct(*(col.alias(f"input_{i}") for i, col in enumerate(input_cols)))
    )
    rename_map = {unused_name(name): name for name in schema.names}
    # Wrap the UDF in a generator (inline) so a downstream filter on a result cannot make the optimizer evaluate it twice.
    return (
        df.select("*", inline(array(result)).alias(*rename_map))
        .drop(*schema.names)
        .withColumnsRenamed(rename_map)
    )
