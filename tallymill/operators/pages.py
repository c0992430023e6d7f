"""Content extraction from a table of stored HTML pages.

Parsing nested elements requires a tokenizer, so this runs in Python and returns only the parsed results to
the JVM. Malformed or truncated pages never fail the stage. Null HTML is treated as an empty page.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from tallymill.functions.html import parse_page
from tallymill.functions.names import column
from tallymill.operators.arrow_stage import compute_columns
from tallymill.parallel import repartition_small_scan

STATUS_OK = 200

# The HTML tag and CSS class that identify a headline on a news list page.
BLOCK_TAG = "div"
BLOCK_CLASS = "post__title"

_PAGE_FIELDS = (
    "title string, og_title string, blocks array<struct<text: string, link: string>>"
)
_PAGES_PER_BATCH = 256


def parse_pages(
    pages: DataFrame,
    html_col: str = "html",
    tag: str = BLOCK_TAG,
    css_class: str = BLOCK_CLASS,
) -> DataFrame:
    """Replace ``html_col`` with ``title``, ``og_title`` and a ``blocks`` array in a single pass.

    The title is the untrimmed text of the first title element, or null if empty. Blocks are the ``tag``
    elements that have class ``css_class``, in document order. A block's text is its stripped text nodes
    joined together, and its link is the href of its first descendant anchor. Comments, scripts and styles
    are ignored.
    """

    def parse_batch(documents: list[str | None]) -> list[dict]:
        return [parse_page(document, tag, css_class) for document in documents]

    return compute_columns(
        repartition_small_scan(pages),
        [html_col],
        parse_batch,
        _PAGE_FIELDS,
        _PAGES_PER_BATCH,
    )


def select_page_titles(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed page with its ``title`` and ``og_title``."""
    return parsed_df.drop("blocks")


def explode_page_blocks(parsed_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode parsed pages into one row per block with a one-based ``block_no``, ``text_col`` and ``link``."""
    exploded_df = parsed_df.select("*", posexplode("blocks").alias("_place", "_block"))
    block_exprs = {
        "block_no": col("_place") + 1,
        text_col: col("_block.text"),
        "link": col("_block.link"),
    }
    return exploded_df.withColumns(block_exprs).drop(
        "title", "og_title", "blocks", "_place", "_block"
    )


def page_outcomes(
    pages: DataFrame, html_col: str = "html", status_col: str = "status_code"
) -> DataFrame:
    """Parse successfully fetched pages. Other rows are kept with ``outcome`` set to ``failed`` and null results."""
    succeeded = column(status_col) == STATUS_OK
    parsed_df = parse_pages(
        pages.withColumn(html_col, when(succeeded, column(html_col))), html_col
    )
    result_exprs = {
        name: when(succeeded, col(name)) for name in ("title", "og_title", "blocks")
    }
    return parsed_df.withColumns(
        {**result_exprs, "outcome": when(succeeded, "parsed").otherwise("failed")}
    )
