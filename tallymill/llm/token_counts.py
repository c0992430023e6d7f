"""Count tokens with a cache, so that no text is encoded twice by the same tokenizer.

The cache is a directory of Parquet files keyed by tokenizer digest and content digest.
It is append-only and equal keys have equal counts, so repeated or interrupted runs are safe.
"""

import hashlib
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.rows import text_bytes
from tallymill.llm.tokenizer_files import read_tokenizer
from tallymill.operators.skew import salted_lookup_join
from tallymill.parallel import core_count
from tallymill.scratch import materialize, scratch_path
from tallymill.shipping import broadcast_model
from tallymill.sources import filesystem
from tallymill.sources.local import local_table

CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens long"

_TEXT_BYTES_PER_TASK = 16 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str | None = None,
    normalize: Callable[[Column], Column] = make_valid_utf8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes`` and ``n_tokens``, without added special tokens or truncation.

    ``tokenizer_path`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. Texts are hashed and
    encoded after ``normalize``, which by default only repairs invalid UTF-8; stronger normalization gives more
    cache hits. Only distinct texts missing from the cache at ``cache_path`` are encoded, and their counts are
    appended to it. Without a path, the cache is scoped to this call.

    Null text is treated as empty, and long text is encoded in full. Duplicate rows, and rows with null or duplicate
    ids, each get the count of their own text. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache_path = cache_path or scratch_path(spark, "token-counts")
    tokenizer_digest, get_counter = _load_tokenizer(spark, tokenizer_path)
    content = coalesce(normalize(text_bytes(text).cast("string")), lit(""))
    contents_df = docs.select(
        column(doc_id).alias("id"),
        length(text_bytes(text)).cast("long").alias("n_bytes"),
        unhex(sha2(content, 256)).alias("content_digest"),
        content.alias("content"),
    ).withColumn("row", xxhash64("id"))

    digests_df = materialize(contents_df.drop("content"))
    by_digest = digests_df.groupBy("content_digest")
    digest_stats_df = by_digest.agg(
        count("*").alias("copies"),
        F.min("row").alias("row"),
        F.max("n_bytes").alias("n_bytes"),
    )
    cache_misses_df = materialize(
        digest_stats_df.join(
            _read_cached_counts(spark, cache_path, tokenizer_digest),
            "content_digest",
            "anti",
        )
    )
    n_misses, uncached_bytes = cache_misses_df.agg(count("*"), F.sum("n_bytes")).first()
    if n_misses:
        # Adding the row hash to the join key spreads duplicate texts across partitions and matches only one of them.
        join_keys = ["content_digest", "row"]
        uncached_df = contents_df.select(*join_keys, "content").join(
            cache_misses_df.select(*join_keys), join_keys, "left_semi"
        )
        new_counts_df = _count_uncached_tokens(uncached_df, get_counter, uncached_bytes)
        new_counts_df.withColumn(
            "tokenizer_digest", lit(tokenizer_digest)
        ).write.parquet(cache_path, "append")

    cached_df = digest_stats_df.join(
        _read_cached_counts(spark, cache_path, tokenizer_digest), "content_digest"
    )
    lookup_df = materialize(
        cached_df.select("content_digest", "copies", "n_tokens").distinct()
    )
    counts_df = salted_lookup_join(
        digests_df, lookup_df, "content_digest", "copies", col("row")
    )
    return counts_df.select(col("id").alias(doc_id), "n_bytes", "n_tokens")


def _read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer_digest: str
) -> DataFrame:
    exists = filesystem.exists(spark, cache_path)
    cache_df = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        if exists
        else local_table(spark, [], CACHE_SCHEMA)
    )
    return cache_df.filter(col("tokenizer_digest") == tokenizer_digest).drop(
        "tokenizer_digest"
    )


def _count_uncached_tokens(
    uncached_df: DataFrame,
    get_counter: Callable[[], Callable[[str], int]],
    n_bytes: int,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Deduplicate within the batch: rows with the same id and text all match the join.
            texts = dict(
                zip(batch["content_digest"].to_pylist(), batch["content"], strict=True)
            )
            counts = pa.array(
                [get_counter()(content.as_py()) for content in texts.values()],
                pa.int64(),
            )
            yield pa.record_batch(
                {
                    "content_digest": pa.array(list(texts), pa.binary()),
                    "n_tokens": counts,
                }
            )

    if n_bytes < core_count(uncached_df) * _TEXT_BYTES_PER_TASK:
        uncached_df = uncached_df.repartition(core_count(uncached_df), "content_digest")
    return uncached_df.mapInArrow(
        process_batches, "content_digest binary, n_tokens long"
    )


def _load_tokenizer(
    spark: SparkSession, path: str
) -> tuple[str, Callable[[], Callable[[str], int]]]:
    """Return a digest of the file and library version, and a getter for the broadcast token counter."""
    readers = {
        ".json": ("tokenizers", _make_json_counter),
        ".model": ("sentencepiece", _make_sentencepiece_counter),
    }
    if Path(path).suffix not in readers:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    library, make_counter = readers[Path(path).suffix]
    data = read_tokenizer(spark, path)
    return hashlib.sha256(
        f"{library} {version(library)}\n".encode() + data
    ).hexdigest(), broadcast_model(spark, data, make_counter)


def _make_json_counter(data: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(data: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=data)
    return lambda text: len(processor.encode(text))
