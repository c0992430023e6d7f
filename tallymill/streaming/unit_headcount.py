"""Streaming job that maintains the headcount per unit from personnel records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.operators.relations import count_by
from tallymill.streaming.job import AggregateJob


class UnitHeadcountStream(AggregateJob):
    """Stores a count for each unit ID in the stream and joins the counts to ``units`` on read.

    Aggregating first avoids join skew from large units and allows ``units`` to change between runs.
    """

    def __init__(self, spark: SparkSession, out_dir: str, units: DataFrame) -> None:
        super().__init__(
            spark, out_dir, "unit_id bigint, employee_count bigint", key=["unit_id"]
        )
        self.units = units

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return count_by(stream_df, ["unit_id"], "employee_count")

    def current(self) -> DataFrame:
        """Return one row per known unit, plus a null-ID row for employees with a missing or unknown unit."""
        known_ids = self.units.selectExpr("unit_id AS known_id").dropna().distinct()
        counts = self.table.read().join(
            known_ids, col("unit_id") == col("known_id"), "full"
        )
        default_unmatched_row = self.spark.sql("SELECT bigint(NULL), 0")
        return (
            counts.selectExpr(
                "known_id AS unit_id", "coalesce(employee_count, 0) AS employees"
            )
            .union(default_unmatched_row)
            .groupBy("unit_id")
            .agg(F.sum("employees").alias("employee_count"))
        )
