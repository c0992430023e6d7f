"""Run Python on Arrow batches inside Spark tasks, for logic that built-in expressions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallymill
from tallymill.parallel import core_count

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tallymill)

MAX_COLLECTED_NUMBERS = 4_000_000

_TASKS_PER_CORE = 4


def compute_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    batch_fn: Callable[..., list[dict]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Replace ``input_cols`` with the computed columns defined by the DDL string ``schema``.

    ``batch_fn`` receives a list of at most ``batch_size`` values per input column and returns a dict per row;
    missing fields are null. The batch size bounds a task's memory, however large the results are.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                results = pa.array(
                    batch_fn(*(chunk[name].to_pylist() for name in input_cols)),
                    result_type,
                )
                passthrough = chunk.drop_columns(list(input_cols))
                yield pa.record_batch(
                    passthrough.columns + results.flatten(),
                    passthrough.schema.names + result_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def map_partition_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
    batch_size: int = 4096,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches and return the rows it yields."""
    result_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(partition_fn(batches), batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_batches, result_schema)


def sum_partitions(
    df: DataFrame,
    num_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum, element-wise, the arrays of length ``size`` that ``partition_fn`` returns for each partition of ``df``.

    Partial sums are collected directly if they are small enough, and otherwise first summed by position in a shuffle.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"position": np.arange(size), "value": partition_fn(filter(len, batches))}
        )

    sums_df = df.mapInArrow(compute_partial_sum, "position long, value double")
    if num_partitions * size > MAX_COLLECTED_NUMBERS:
        sums_df = sums_df.groupBy("position").agg(F.sum("value").alias("value"))
    collected = sums_df.toArrow()
    return np.bincount(
        collected["position"].to_numpy(), collected["value"].to_numpy(), minlength=size
    )


class ArraySumAggregator:
    """Sums arrays computed from a DataFrame's Arrow batches, for iterative workloads such as training.

    The input is coalesced to a few partitions per core, so the number of partial sums does not grow with the data.
    """

    def __init__(self, df: DataFrame) -> None:
        self._df = df.coalesce(_TASKS_PER_CORE * core_count(df))
        self._partitions = self._df.rdd.getNumPartitions()

    def sum(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum the arrays of length ``size`` that ``batch_fn`` returns for each batch, in one pass over the data."""
        return sum_partitions(
            self._df,
            self._partitions,
            lambda batches: sum(map(batch_fn, batches), np.zeros(size)),
            size,
        )
