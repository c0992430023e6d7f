"""Streaming job that maintains each page's latest headlines from page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallymill.operators.pages import explode_page_blocks, parse_pages
from tallymill.plans.news.headlines import filter_successful_fetches
from tallymill.sources.parquet import write_parquet
from tallymill.sources.stored_table import Properties
from tallymill.streaming.job import MicroBatchJob

_SCHEMA = "url string, fetched_at timestamp_ntz, fetch_id bigint, blocks array<struct<text: string, link: string>>"


class LatestHeadlinesStream(MicroBatchJob):
    """Keeps the latest successful fetch for each URL, breaking ties by highest fetch ID.

    The table has one row per URL with the fetch's timestamp, ID and headlines (possibly none). A fetch is parsed
    only if it is the latest in its batch and newer than the stored one. The next batch overwrites the staged HTML.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir, _SCHEMA, key=["url"])

    def commit(
        self, batch_df: DataFrame, batch_id: int, properties: Properties
    ) -> None:
        ordering_key = struct("fetched_at", "fetch_id")
        latest = (
            filter_successful_fetches(batch_df)
            .groupBy("url")
            .agg(F.max(struct("fetched_at", "fetch_id", "html")).alias("fetch"))
        )
        stored = self.table.read().select("url", ordering_key.alias("stored"))
        joined = latest.select("url", "fetch.*").join(stored, "url", "left")
        updates = joined.filter(
            col("stored").isNull() | (ordering_key > col("stored"))
        ).drop("stored")
        self.table.upsert(
            parse_pages(write_parquet(updates, f"{self.out_dir}/to-parse")), properties
        )

    def current(self) -> DataFrame:
        headlines = explode_page_blocks(self.table.read(), "headline")
        return headlines.select("url", "block_no", "fetch_id", "headline", "link")
