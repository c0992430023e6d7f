"""Substring deduplication: remove passages that repeat in a corpus, using Rabin-Karp hashes of all word windows.

1. Each task hashes the windows of a chunk of documents. Duplicates within the chunk are resolved map-side and
   their hash is emitted only once, so even a passage that makes up a third of the corpus creates no hot key.
2. The hashes are shuffled into buckets of bounded size and counted.
3. The repeated windows are shuffled by document and merged into maximal intervals.

Two windows are considered equal if their 64-bit hashes match and a second, independent hash assigns them to the
same bucket. The number of buckets grows with the corpus, so the false positive probability per window stays at
about 1e-13 at any scale.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length, xxhash64
from pyspark.sql.types import IntegralType

from tallymill.functions.names import column
from tallymill.llm.packets import FAN_OUT, PACKET_SCHEMA, BucketRouter
from tallymill.llm.rows import add_computed_columns, text_bytes, unused_name
from tallymill.llm.words import (
    BASE,
    SECOND_BASE,
    RollingHash,
    get_duplicate_masks,
    hash_terms,
    merge_intervals,
    word_bounds,
)
from tallymill.parallel import core_count
from tallymill.scratch import materialize

TEXT_BYTES_PER_BUCKET = 4 << 20

_WINDOWS_PER_CHUNK = 1 << 19

# A record is a window to count, a known duplicate hash, or an interval of ``length`` words marked for removal.
_RECORD_DTYPE = np.dtype(
    [("hash", "u8"), ("doc", "i8"), ("start", "i4"), ("length", "i4"), ("bucket", "u4")]
)
_UNDECIDED, _HASH_ONLY = 0, -1

_INTERVALS_TYPE = "array<struct<first_word: int, end_word: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = 35,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, so no tie-breaking is needed. Duplicates are detected on the
    original input. Adds ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word indices, end-exclusive)
    and ``kept_text`` (the text without those words and their trailing whitespace). ``bucket_bytes`` sets how much
    text a task counts at once; like ``fan_out``, it does not affect the result.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are hashed in full.
    Duplicate rows count as separate occurrences, and rows with null or duplicate ids are each evaluated on their
    own text. Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    key_col = unused_name("doc")
    intervals_col = unused_name("intervals")
    keyed_docs = docs.withColumn(key_col, _document_key(docs, doc_id, text))
    texts = keyed_docs.select(col(key_col).alias("doc"), text_bytes(text).alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    router = BucketRouter(
        _RECORD_DTYPE,
        max(core_count(docs), math.ceil(total_bytes / bucket_bytes)),
        fan_out,
    )

    intervals = materialize(_find_repeated_intervals(texts, window_size, router)).toDF(
        key_col, intervals_col
    )
    # Force a sort-merge join: the intervals grow with the corpus, and their on-disk size is a poor estimate of memory use.
    joined = keyed_docs.join(intervals.hint("merge"), key_col, "left")
    deduplicated = add_computed_columns(
        joined,
        [text_bytes(text), col(intervals_col)],
        _remove_intervals,
        "n_words long, n_removed long, kept_text string",
    )
    return deduplicated.withColumn(
        "removed", coalesce(intervals_col, array().cast(_INTERVALS_TYPE))
    ).drop(key_col, intervals_col)


def _document_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Return the id as the key if ids are unique, non-null integers (they compress better), else a hash of id and text."""
    ids = docs.select(column(doc_id).alias("id"))
    ambiguous_ids = (
        ids.groupBy("id").count().filter(col("id").isNull() | (col("count") > 1))
    )
    if (
        isinstance(ids.schema["id"].dataType, IntegralType)
        and ambiguous_ids.count() == 0
    ):
        return column(doc_id).cast("long")
    return xxhash64(column(doc_id), text_bytes(text))


def _find_repeated_intervals(
    texts: DataFrame, window_size: int, router: BucketRouter
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _iter_window_chunks(batches, window_size, router.buckets):
            is_repeated, is_later_occurrence = get_duplicate_masks(windows["hash"])
            local_intervals = _merge_into_intervals(
                windows[is_repeated], window_size, router.buckets
            )
            windows["length"][is_repeated] = _HASH_ONLY
            yield from router.send(
                np.concatenate([windows[~is_later_occurrence], local_intervals])
            ).to_batches()

    def find_duplicates_in_bucket(records: np.ndarray) -> pa.Table:
        should_remove = records["length"] > 0
        hash_indices = np.flatnonzero(~should_remove)
        should_remove[hash_indices] = get_duplicate_masks(
            records["hash"][hash_indices]
        )[0]
        return router.send(
            _merge_into_intervals(
                records[should_remove & (records["length"] != _HASH_ONLY)],
                window_size,
                router.buckets,
            )
        )

    def group_by_document(records: np.ndarray) -> pa.Table:
        merged = _merge_into_intervals(records, window_size, router.buckets)
        doc_keys, offsets = np.unique(merged["doc"], return_index=True)
        bounds = [merged["start"].copy(), merged["start"] + merged["length"]]
        intervals = pa.StructArray.from_arrays(bounds, ["first_word", "end_word"])
        return pa.table(
            {
                "doc": doc_keys,
                "intervals": pa.ListArray.from_arrays(
                    np.append(offsets, len(merged)), intervals
                ),
            }
        )

    # Sort so that chunking is deterministic when a task is retried after executor loss.
    hashed = texts.sortWithinPartitions("doc").mapInArrow(hash_windows, PACKET_SCHEMA)
    duplicates = router.receive(hashed, find_duplicates_in_bucket, PACKET_SCHEMA)
    return router.receive(
        duplicates, group_by_document, f"doc long, intervals {_INTERVALS_TYPE}"
    )


def _iter_window_chunks(
    batches: Iterator[pa.RecordBatch], window_size: int, n_buckets: int
) -> Iterator[np.ndarray]:
    chunk, chunk_size = [], 0
    for batch in batches:
        for doc_key, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
            term_hashes = hash_terms(text.as_py().split())
            records = np.zeros(
                max(0, len(term_hashes) - window_size + 1), _RECORD_DTYPE
            )
            records["doc"], records["start"] = doc_key, np.arange(len(records))
            records["hash"] = RollingHash(term_hashes, BASE).windows(window_size)
            records["bucket"] = _assign_buckets(
                RollingHash(term_hashes, SECOND_BASE).windows(window_size), n_buckets
            )
            chunk.append(records.view(np.uint8))
            chunk_size += len(records) + 1
            if chunk_size >= _WINDOWS_PER_CHUNK:
                yield np.concatenate(chunk).view(_RECORD_DTYPE)
                chunk, chunk_size = [], 0
    if chunk:
        yield np.concatenate(chunk).view(_RECORD_DTYPE)


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket hashes by their high bits, the only well-mixed bits of a polynomial hash modulo a power of two."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32


def _merge_into_intervals(
    records: np.ndarray, window_size: int, n_buckets: int
) -> np.ndarray:
    """Merge repeated windows and intervals, and bucket the results by document."""
    doc_keys, doc_indices = np.unique(records["doc"], return_inverse=True)
    # Offset each document into its own range so that all documents can be merged in one pass.
    starts = (doc_indices << 32) + records["start"]
    lengths = np.where(records["length"] == _UNDECIDED, window_size, records["length"])
    starts, ends = merge_intervals(starts, starts + lengths)
    merged = np.zeros(len(starts), _RECORD_DTYPE)
    merged["doc"], merged["start"], merged["length"] = (
        doc_keys[starts >> 32],
        starts & 0xFFFFFFFF,
        ends - starts,
    )
    merged["bucket"] = _assign_buckets(
        merged["doc"].astype(np.uint64) * np.uint64(BASE), n_buckets
    )
    return merged


def _remove_intervals(text: bytes, intervals: list[dict] | None) -> tuple:
    word_starts = np.append(word_bounds(text)[0], len(text))
    kept_segments, offset, n_removed = [], 0, 0
    for interval in intervals or ():
        kept_segments.append(text[offset : word_starts[interval["first_word"]]])
        offset = word_starts[interval["end_word"]]
        n_removed += interval["end_word"] - interval["first_word"]
    return (
        len(word_starts) - 1,
        n_removed,
        b"".join([*kept_segments, text[offset:]]).decode(errors="replace"),
    )
