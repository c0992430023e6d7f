"""Extract titles and headlines from stored fetches. Only fetches with HTTP status 200 are parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_size, col, count, inline

from tallymill.operators.pages import (
    STATUS_OK,
    explode_page_blocks,
    select_page_titles,
    page_outcomes,
    parse_pages,
)
from tallymill.sources.parquet import Table, write_parquet
from tallymill.sources.reports import write_reports

NEWS_PAGES = Table(
    "news_pages",
    "fetch_id bigint, url string, fetched_at timestamp_ntz, status_code int, html string",
)


def filter_successful_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return fetches with HTTP status 200. Error pages are excluded even if they contain headlines."""
    return fetches_df.filter(col("status_code") == STATUS_OK)


def titles(fetches_df: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``title`` and ``og_title`` for each successful fetch."""
    return select_page_titles(
        parse_pages(filter_successful_fetches(fetches_df).select("fetch_id", "html"))
    )


def headlines(fetches_df: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``block_no``, ``headline`` and ``link`` for each headline in a successful fetch."""
    return explode_page_blocks(
        parse_pages(filter_successful_fetches(fetches_df).select("fetch_id", "html")),
        "headline",
    )


def build_headline_catalog(fetches_df: DataFrame) -> DataFrame:
    """Return the fetch count, URL count and first and last seen times for each distinct headline and link.

    Headlines are deduplicated within each page and URLs are counted with a two-stage aggregation. This
    avoids a distinct count that would be skewed by headlines appearing on every page.
    """
    parsed_df = parse_pages(
        filter_successful_fetches(fetches_df).select("url", "fetched_at", "html")
    )
    return (
        parsed_df.select(
            "url",
            "fetched_at",
            inline(array_distinct("blocks")).alias("headline", "link"),
        )
        .groupBy("headline", "link", "url")
        .agg(
            count("*").alias("fetches"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .groupBy("headline", "link")
        .agg(
            F.sum("fetches").alias("fetch_count"),
            count("*").alias("url_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def run_extraction(spark: SparkSession, fetches_path: str, out_dir: str) -> DataFrame:
    """Parse the fetches in a single pass and return the outcome of each.

    Writes the Parquet table ``parsed`` and the CSV datasets ``titles``, ``headlines`` and
    ``failed_fetches`` under ``out_dir``. A rerun overwrites all four.
    """
    fetches_df = NEWS_PAGES.scan(spark, fetches_path).drop("fetched_at")
    pages_df = write_parquet(page_outcomes(fetches_df), f"{out_dir}/parsed")
    parsed_df = pages_df.filter("outcome = 'parsed'").drop("status_code", "outcome")
    reports = {
        "titles": lambda: select_page_titles(parsed_df),
        "headlines": lambda: explode_page_blocks(parsed_df, "headline"),
        "failed_fetches": lambda: pages_df.filter("outcome = 'failed'").select(
            "fetch_id", "url", "status_code"
        ),
    }
    write_reports(spark, reports, out_dir)
    headline_count = array_size("blocks").cast("long").alias("headline_count")
    return pages_df.select(
        "fetch_id", "url", "status_code", "outcome", "title", "og_title", headline_count
    )
