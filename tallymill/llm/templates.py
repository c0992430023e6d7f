"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often in every page of a host, so they share an
occurrence vector. Vectors are never materialized. Each is represented by its dot product with a pseudo-random
coefficient per page. That is a plain sum, so even a host with a third of all pages is aggregated map-side.

An equivalence class belongs to the template if it is large, frequent and valid: its tokens have a consistent
order, and each of its occurrences lies within a single slot of every higher-priority class, so the classes nest.
Frequency is never measured against the whole host, so a layout is detected however many other pages there are.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    listagg,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallymill.llm.markup import KIND_MASK, TEXT
from tallymill.llm.rows import add_computed_columns
from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize

PAGES_PER_TASK = 2_000

# A text is constant if it is on this fraction of the pages with text in its container. The rest may be error pages.
CONSTANT_TEXT_RATIO = 0.9

_HOST_CACHE_SIZE = 128

# Tokens on at least this fraction of a host's pages are joined to all of its pages, and the others only to the pages
# that contain them. This bounds the data joined to each page and does not affect the result.
_COMMON_TOKEN_RATIO = 0.1

# Two projections with coefficients below 2**24 allow 2**39 occurrences of a token before a 64-bit sum overflows.
_PROJECTIONS = ("projection_1", "projection_2")
_FACTOR_LIMIT = 1 << 24

# Identifies a class and sorts higher-priority classes first.
Rank = int | tuple[int, ...]


@dataclass(frozen=True)
class TemplateRules:
    """Size, frequency and validity thresholds for token classes. Only distinct pages are counted.

    A class containing a tag is frequent if it is on at least ``min_pages`` pages. A text-only class could be a
    republished article, so one of its tokens must also be on ``min_share`` of the pages with text in its container.
    """

    min_tokens: int = 2
    min_pages: int = 3
    min_share: float = 0.1
    max_invalid_share: float = 0.1


class TemplateEntry(NamedTuple):
    """Statistics for a template token: the number of ``pages`` containing it and its host-level totals.

    ``box_pages`` counts pages with any text in its box: the container of a text, or a start tag's own element.
    """

    class_id: int
    pages: int
    box_pages: int
    occurrences: int
    prose: int
    links: int


def infer_templates(
    outlines: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the template tokens as two materialized tables: ``host, rows, common`` and ``digest, rows, rare``.

    ``outlines`` is a materialized table with one row per page: its ``host``, a ``digest`` of host and source, its
    ordered token ``keys``, and ``tokens``, which lists each distinct ``key`` with the key of its ``box`` if it is
    visible text, its ``occurrences`` and its ``prose`` and ``links`` character counts.

    ``rows`` counts the rows of ``outlines`` with that host or digest. Parsed with :func:`make_token_table_reader`, a
    page's ``common`` and ``rare`` tables together map each of its template's tokens to a :class:`TemplateEntry`.

    Pages with identical tokens are deduplicated, so duplicated content is not mistaken for template.
    """
    hashed_df = outlines.withColumn("page", xxhash64("keys"))
    pages_df = materialize(hashed_df.groupBy("host", "page", "keys", "tokens").count())
    hosts_df = pages_df.groupBy("host").agg(
        count("*").alias("host_pages"), F.sum("count").alias("rows")
    )
    candidates_df = materialize(_find_frequent_classes(pages_df, hosts_df, rules))
    flagged_df = candidates_df.join(
        _find_invalid_classes(pages_df, candidates_df, rules),
        ["host", "class_id"],
        "left",
    )
    valid_df = materialize(
        flagged_df.filter(col("invalid_share").isNull() | _is_standalone_token())
    )

    sources_df = hashed_df.groupBy("host", "page", "digest").agg(
        count("*").alias("rows")
    )
    rare_df = sources_df.join(
        _build_rare_token_tables(pages_df, valid_df, TemplateEntry._fields),
        ["host", "page"],
    ).select("digest", "rows", "rare")
    return materialize(
        _build_common_token_tables(valid_df, "rows", TemplateEntry._fields)
    ), materialize(rare_df)


def make_token_table_reader(
    entry_factory: Callable[..., tuple],
) -> Callable[[str | None, str | None], dict[int, tuple]]:
    """Return a function that parses a page's two token tables into entries by key, caching recent hosts' tables."""
    cache = {}

    def parse_table(table: str | None) -> dict[int, tuple]:
        return {
            int(key): entry_factory(*map(int, values))
            for key, *values in map(str.split, (table or "").splitlines())
        }

    def read_tables(common: str | None, rare: str | None) -> dict[int, tuple]:
        if common not in cache:
            if len(cache) >= _HOST_CACHE_SIZE:
                cache.clear()
            cache[common] = parse_table(common)
        return cache[common] | parse_table(rare) if rare else cache[common]

    return read_tables


def get_class_orders(
    keys: Iterable[int], classes: dict[int, tuple[Rank, int]]
) -> dict[Rank, tuple[int, ...] | None]:
    """Return the token order of each class in a page, or None for a class with inconsistent order or nesting.

    ``classes`` maps a token to its class id and class size. Smaller ids have higher priority. When two
    classes overlap without nesting, the lower-priority one is invalid.
    """
    sequences: dict[int, list[int]] = {}
    open_classes, misnested = [], set()
    for key in filter(classes.__contains__, keys):
        class_id, size = classes[key]
        sequence = sequences.setdefault(class_id, [])
        if len(sequence) % size == 0:
            open_classes.append(class_id)
        elif open_classes[-1] != class_id:
            misnested.update(
                max(class_id, inner_id)
                for inner_id in open_classes[open_classes.index(class_id) + 1 :]
            )
        sequence.append(key)
        if len(sequence) % size == 0:
            open_classes.remove(class_id)
    orders = {}
    for class_id, sequence in sequences.items():
        order = sequence[: classes[sequence[0]][1]]
        is_valid = class_id not in misnested and sequence == order * (
            len(sequence) // len(order)
        )
        orders[class_id] = tuple(order) if is_valid else None
    return orders


def _serialize_token_table(value_cols: Sequence[str]) -> Column:
    """Aggregate tokens into one string with a line of values per token, which is cheap to join to every page."""
    return listagg(concat_ws(" ", "key", *value_cols), "\n")


def _is_tag() -> Column:
    return col("key").bitwiseAND(KIND_MASK) != TEXT


def _is_common() -> Column:
    return col("pages") >= _COMMON_TOKEN_RATIO * col("host_pages")


def _is_standalone_token() -> Column:
    """Check whether a token needs no valid class: a tag that no page repeats, or a text constant in its container.

    A layout's class fails the nesting check if it has tokens on both sides of a tag shared with other layouts.
    """
    is_constant = (col("box_pages") > 0) & (
        col("pages") >= CONSTANT_TEXT_RATIO * col("box_pages")
    )
    return when(_is_tag(), col("occurrences") == col("pages")).otherwise(is_constant)


def _build_common_token_tables(
    tokens_df: DataFrame, weight_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build each host's ``common`` table, bounded by its mean tokens per page divided by ``_COMMON_TOKEN_RATIO``."""
    return (
        tokens_df.filter(_is_common())
        .groupBy("host", weight_col)
        .agg(_serialize_token_table(value_cols).alias("common"))
    )


def _build_rare_token_tables(
    pages_df: DataFrame, tokens_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Build a ``rare`` table of the non-common tokens for each distinct page that has any."""
    page_tokens_df = pages_df.select("host", "page", explode("tokens.key").alias("key"))
    matched_df = page_tokens_df.join(tokens_df.filter(~_is_common()), ["host", "key"])
    return matched_df.groupBy("host", "page").agg(
        _serialize_token_table(value_cols).alias("rare")
    )


def _find_frequent_classes(
    pages_df: DataFrame, hosts_df: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the tokens of classes that meet the size and frequency thresholds, plus standalone tokens."""
    coefficients = {
        name: pmod(xxhash64("page", lit(name)), lit(_FACTOR_LIMIT))
        for name in _PROJECTIONS
    }
    by_token = (
        pages_df.withColumns(coefficients)
        .select("host", *coefficients, inline("tokens"))
        .groupBy("host", "key")
    )
    token_stats_df = by_token.agg(
        count("*").alias("pages"),
        count_if(col("prose") + col("links") > 0).alias("filled_pages"),
        F.max("box").alias("box"),
        *(F.sum(name).alias(name) for name in ("occurrences", "prose", "links")),
        *(F.sum(col(name) * col("occurrences")).alias(name) for name in coefficients),
    )
    recurring_df = _with_box_pages(
        materialize(token_stats_df.filter(col("pages") >= rules.min_pages))
    )

    is_frequent = _is_tag() | (
        (col("box_pages") > 0) & (col("pages") >= rules.min_share * col("box_pages"))
    )
    class_window = Window.partitionBy("host", "class_id")
    classified_df = recurring_df.withColumn(
        "class_id", xxhash64("pages", "occurrences", *coefficients)
    ).withColumns(
        {
            "size": count("*").over(class_window),
            "frequent": bool_or(is_frequent).over(class_window),
        }
    )
    candidates_df = classified_df.filter(
        (col("frequent") & (col("size") >= rules.min_tokens)) | _is_standalone_token()
    )
    return salted_lookup_join(
        candidates_df, materialize(hosts_df), "host", "host_pages", col("key")
    )


def _with_box_pages(tokens_df: DataFrame) -> DataFrame:
    """Add ``box_pages`` to a materialized token table, using 0 if the container is missing or never has text."""
    keyed_df = tokens_df.withColumn(
        "place", concat_ws(" ", coalesce("box", "key"), "host")
    )
    containers_df = keyed_df.filter(_is_tag() & (col("filled_pages") > 0))
    lookup_df = materialize(
        containers_df.select("place", col("filled_pages").alias("box_pages"))
    )
    return (
        salted_lookup_join(keyed_df, lookup_df, "place", "box_pages", col("key"))
        .drop("place")
        .fillna({"box_pages": 0})
    )


def _find_invalid_classes(
    pages_df: DataFrame, candidates_df: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the classes whose order or nesting is inconsistent on more than ``max_invalid_share`` of their pages."""
    value_cols = ["pages", "size", "occurrences", "class_id"]
    read_classes = make_token_table_reader(
        lambda support, size, *tiebreakers: ((-support, -size, *tiebreakers), size)
    )

    def compute_orders(keys: list[int], common: str | None, rare: str | None) -> tuple:
        return (
            [
                (rank[-1], order)
                for rank, order in get_class_orders(
                    keys, read_classes(common, rare)
                ).items()
            ],
        )

    with_rare_df = pages_df.join(
        materialize(_build_rare_token_tables(pages_df, candidates_df, value_cols)),
        ["host", "page"],
        "left",
    )
    common_df = materialize(
        _build_common_token_tables(candidates_df, "host_pages", value_cols)
    )
    joined_df = salted_lookup_join(
        with_rare_df, common_df, "host", "host_pages", col("page"), PAGES_PER_TASK
    )
    orders_df = add_computed_columns(
        joined_df.filter(coalesce("common", "rare").isNotNull()),
        [col("keys"), col("common"), col("rare")],
        compute_orders,
        "orders array<struct<class_id: long, order: array<long>>>",
    )
    order_counts_df = (
        orders_df.select("host", inline("orders"))
        .groupBy("host", "class_id", "order")
        .count()
    )
    top_order_count = F.max(when(col("order").isNotNull(), col("count")).otherwise(0))
    ratios_df = order_counts_df.groupBy("host", "class_id").agg(
        (1 - top_order_count / F.sum("count")).alias("invalid_share")
    )
    return ratios_df.filter(col("invalid_share") > rules.max_invalid_share)
