"""Streaming job that maintains a table of distinct specification records from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.cleaning import sentinels_to_null
from tallymill.operators.relations import count_by
from tallymill.plans.phones.cleaning import NOT_AVAILABLE
from tallymill.plans.phones.tables import (
    DATA_COLUMNS,
    DATA_SCHEMA,
    FILE_KEY,
    spec_records,
)
from tallymill.sources.parquet import write_parquet
from tallymill.sources.raw_csv import split_files
from tallymill.sources.stored_table import Properties
from tallymill.streaming.job import MicroBatchJob


class DistinctSpecsStream(MicroBatchJob):
    """Tracks the ``copy_count`` of each distinct record and writes rejected records to ``out_dir/rejected``.

    Each micro-batch appends partial counts, which are summed on read. The job is therefore stateless, and the
    cost of a batch does not depend on the table size.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir, f"{DATA_SCHEMA}, copy_count bigint")

    def commit(
        self, batch_df: DataFrame, batch_id: int, properties: Properties
    ) -> None:
        records = spec_records(split_files(batch_df)).persist()
        try:
            rejected = records.filter("reject_reason IS NOT NULL").select(
                *FILE_KEY, "reject_reason", "rejected_text"
            )
            write_parquet(rejected, f"{self.out_dir}/rejected/batch={batch_id}")
            accepted = sentinels_to_null(
                records.filter("reject_reason IS NULL").select(*DATA_COLUMNS),
                [NOT_AVAILABLE],
            )
            self.table.change(
                add=count_by(accepted, DATA_COLUMNS, "copy_count"),
                properties=properties,
            )
        finally:
            records.unpersist()

    def current(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(*DATA_COLUMNS)
            .agg(F.sum("copy_count").alias("copy_count"))
        )
