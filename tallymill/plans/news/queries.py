"""Named queries over ``news_pages``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.news.headlines import (
    NEWS_PAGES,
    build_headline_catalog,
    headlines,
    run_extraction,
    titles,
)
from tallymill.scratch import scratch_path
from tallymill.streaming.latest_headlines import LatestHeadlinesStream


def page_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and Open Graph title of each successfully fetched page."""
    return titles(NEWS_PAGES.read(spark, data_dir))


def page_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines and links from each successfully fetched page."""
    return headlines(NEWS_PAGES.read(spark, data_dir))


def headline_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct headlines with their occurrence counts and first and last seen times."""
    return build_headline_catalog(NEWS_PAGES.read(spark, data_dir))


def news_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the titles and headlines as CSV and return the outcome of every fetch."""
    return run_extraction(spark, NEWS_PAGES.path(data_dir), scratch_path(spark, "news"))


def news_latest_headlines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available fetches as a stream and return the latest headlines for each URL."""
    job = LatestHeadlinesStream(spark, scratch_path(spark, "latest-headlines"))
    return job.catch_up(NEWS_PAGES.stream(spark, NEWS_PAGES.path(data_dir)))
