"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Text is normalised by lower-casing A-Z and treating runs of ASCII letters, digits and non-ASCII characters as
words. The automaton holds every benchmark window (word n-gram), with a space before and after each word, so a
single scan of a normalised document finds all occurrences and matches only on word boundaries.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.rows import add_computed_columns, text_bytes, unused_name
from tallymill.llm.words import (
    WORD_NORMALIZATION_TABLE,
    code_point_offsets,
    merge_intervals,
    run_bounds,
)
from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize
from tallymill.shipping import check_model_size, broadcast_model

# The automaton uses about 50 bytes of worker memory per byte of window text.
MAX_WINDOW_BYTES = 4 << 20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a match of ``window`` consecutive benchmark words.

    ``item_texts`` names the benchmark's text columns, such as question and answer. A text shorter than ``window``
    forms a single window, and a text with no words is ignored. Adds ``n_words``, ``n_hit``, ``contaminated``,
    ``item_ids`` (distinct, as sorted strings) and ``hit_spans``: the maximal runs of matched words, as word
    indices and as code point offsets into the original text, both end-exclusive.

    If the benchmark windows fit in ``max_window_bytes``, the documents are scanned once with a single automaton
    and no shuffle. A larger benchmark is split into shards of that size, with the same result.

    Null or empty text has no words and is not contaminated. Long text is never truncated. A window shared by
    several items reports all of them; a window from an item with a null id flags words but reports no id.
    Duplicate items count once, and duplicate documents each get a result. An empty benchmark flags nothing, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_benchmark_windows(benchmark, window, item_id, item_texts))
    n_shards = max(1, math.ceil(_estimate_window_bytes(windows) / max_window_bytes))
    shard_id = pmod(xxhash64("pattern", "item_id"), lit(n_shards))
    *prior_shards, last_shard = (windows.filter(shard_id == i) for i in range(n_shards))
    scanned = (
        _scan_and_merge_hits(docs, text, prior_shards, last_shard)
        if prior_shards
        else _scan_benchmark_part(docs, text, last_shard)
    )
    return scanned.withColumn("contaminated", col("n_hit") > 0)


def _benchmark_windows(
    benchmark: DataFrame, window: int, item_id: str, item_texts: Sequence[str]
) -> DataFrame:
    def extract_windows(content: bytes) -> tuple:
        words = content.translate(WORD_NORMALIZATION_TABLE).split()
        starts = range(max(1, len(words) - window + 1) if words else 0)
        return (
            [_join_and_pad_words(words[start : start + window]) for start in starts],
        )

    contents = explode(array(*map(text_bytes, item_texts))).alias("content")
    items = benchmark.select(column(item_id).cast("string").alias("item_id"), contents)
    with_patterns = add_computed_columns(
        items, [col("content")], extract_windows, "patterns array<binary>"
    )
    return with_patterns.select(
        explode("patterns").alias("pattern"), "item_id"
    ).distinct()


def _estimate_window_bytes(windows: DataFrame) -> int:
    return (
        windows.agg(
            F.sum(F.length("pattern") + coalesce(octet_length("item_id"), lit(0)))
        ).first()[0]
        or 0
    )


def _scan_benchmark_part(
    docs: DataFrame, text: str, windows: DataFrame, prior_cols: Sequence[str] = ()
) -> DataFrame:
    """Scan for one benchmark shard. ``prior_cols`` optionally names the item id and span columns of prior shards."""
    get_automaton = _broadcast_automaton(windows)
    return add_computed_columns(
        docs,
        [text_bytes(text), *map(col, prior_cols)],
        lambda *row: _find_hits(get_automaton(), *row),
        _HITS_SCHEMA,
    )


def _scan_and_merge_hits(
    docs: DataFrame, text: str, prior_shards: Sequence[DataFrame], last_shard: DataFrame
) -> DataFrame:
    """Materialize the hits of the prior shards, keyed by text digest, and merge them in while scanning the last."""
    key_col, count_col, items_col, spans_col = map(
        unused_name, ("digest", "copies", "items", "spans")
    )
    keyed_docs = docs.withColumn(key_col, unhex(sha2(text_bytes(text), 256)))

    def materialize_hits(windows: DataFrame) -> DataFrame:
        hits = _scan_benchmark_part(keyed_docs, text, windows).filter(col("n_hit") > 0)
        return materialize(hits.groupBy(key_col, "item_ids", "hit_spans").count())

    by_digest = reduce(DataFrame.union, map(materialize_hits, prior_shards)).groupBy(
        key_col
    )
    prior_hits = by_digest.agg(
        F.max("count").alias(count_col),
        flatten(collect_list("item_ids")).alias(items_col),
        flatten(collect_list("hit_spans")).alias(spans_col),
    )
    joined = salted_lookup_join(
        keyed_docs, materialize(prior_hits), key_col, count_col, spark_partition_id()
    )
    return _scan_benchmark_part(joined, text, last_shard, [items_col, spans_col]).drop(
        key_col, count_col, items_col, spans_col
    )


def _broadcast_automaton(windows: DataFrame) -> Callable[[], ahocorasick.Automaton]:
    check_model_size(
        windows.sparkSession, "the benchmark's windows", _estimate_window_bytes(windows)
    )
    patterns, item_ids = windows.toArrow().to_pydict().values()
    return broadcast_model(
        windows.sparkSession,
        list(zip(patterns, item_ids, strict=True)),
        _build_automaton,
    )


def _build_automaton(windows: list[tuple[bytes, str | None]]) -> ahocorasick.Automaton:
    ids_by_pattern: dict[bytes, set] = {}
    for pattern, item_id in windows:
        ids_by_pattern.setdefault(pattern, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, ids in ids_by_pattern.items():
        # Decode as Latin-1 so the automaton sees exactly one character per byte.
        automaton.add_word(
            pattern.decode("latin-1"),
            (pattern.count(b" ") - 1, frozenset(ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _find_hits(
    automaton: ahocorasick.Automaton, text: bytes, prior_item_ids=None, prior_spans=None
) -> tuple:
    normalised = text.translate(WORD_NORMALIZATION_TABLE)
    words = normalised.split()
    matches = (
        list(automaton.iter(_join_and_pad_words(words).decode("latin-1")))
        if len(automaton)
        else []
    )
    if not matches and not prior_spans:
        return len(words), 0, [], []

    starts, ends = run_bounds(np.frombuffer(normalised, np.uint8) != 0x20)
    # The automaton reports each match at the offset of the space after its last word.
    space_offsets = np.cumsum(ends - starts + 1)
    end_words = np.searchsorted(space_offsets, [offset for offset, _ in matches]) + 1
    intervals = [
        (end - length, end)
        for end, (_, (length, _)) in zip(end_words.tolist(), matches, strict=True)
    ]
    intervals += [(span["first_word"], span["end_word"]) for span in prior_spans or ()]
    first, end = merge_intervals(*np.array(intervals).T)
    spans = np.vstack(
        [first, end, code_point_offsets(text, np.array([starts[first], ends[end - 1]]))]
    )
    item_ids = set(prior_item_ids or ()).union(*{ids for _, (_, ids) in matches})
    return (
        len(words),
        int((end - first).sum()),
        sorted(item_ids),
        list(map(tuple, spans.T.tolist())),
    )
