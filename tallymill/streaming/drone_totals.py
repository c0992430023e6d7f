"""Streaming job that maintains the dashboard's quarterly totals, handling late and duplicate usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, trunc

from tallymill.functions.dates import format_date
from tallymill.plans.drones.dashboard import filter_valid_reports
from tallymill.streaming.job import LAST_BATCH_KEY, AggregateJob

_SCHEMA = "period_start date, series_name string, period_label string, report_count bigint, total_count bigint"


class DroneTotalsStream(AggregateJob):
    """Counts each report once. Duplicates can arrive arbitrarily late, so every report is retained in state."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir, _SCHEMA, key=["period_start", "series_name"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate reports, setting ``is_new`` when all of a report's copies have the same batch timestamp.

        Unlike a streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
        """
        reports = filter_valid_reports(stream_df)
        batch_time = col("batch_time")
        timestamped = reports.withColumn("batch_time", current_timestamp())
        return timestamped.groupBy(*reports.columns).agg(
            (F.min(batch_time) == F.max(batch_time)).alias("is_new")
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Add new reports to the stored totals, unless the batch was already committed before a restart."""
        if self.table.properties().get(LAST_BATCH_KEY) == batch_id:
            # The batch must still be evaluated so that its state is committed to the state store.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        new_reports = updates_df.filter("is_new").select(
            trunc("used_on", "quarter").alias("period_start"),
            "series_name",
            lit(1).alias("report_count"),
            coalesce("drone_count", lit(0)).alias("total_count"),
        )
        totals = (
            new_reports.union(self.table.read().select(*new_reports.columns))
            .groupBy("period_start", "series_name")
            .agg(
                format_date(col("period_start"), "quarter").alias("period_label"),
                F.sum("report_count").alias("report_count"),
                F.sum("total_count").alias("total_count"),
            )
        )
        self.table.replace(totals, {LAST_BATCH_KEY: batch_id})
