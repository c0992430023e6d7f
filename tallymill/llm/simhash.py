"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

With a single tree of all fingerprints, every query would visit a large part of it. Instead, the bits are split
into blocks: two fingerprints within Hamming distance k differ in at most k blocks, so each combination of matching
blocks gives a blocking key that puts them in the same small tree. Trees are built on the executors, in shards of
bounded size. An oversized shard is split into parts, whose trees are broadcast to the tasks that run the other
parts' queries, or shuffled if they exceed the broadcast threshold. This way no edge is missed and no task processes
an entire group. Tasks return spanning edges rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.bk_trees import BKForest
from tallymill.llm.components import EDGE_SCHEMA, connected_components, union_components
from tallymill.llm.rows import add_computed_columns, text_bytes, unused_name
from tallymill.operators.skew import salted_lookup_join
from tallymill.parallel import core_count
from tallymill.scratch import materialize

SEED = 42
SHARD_SIZE = 1 << 14
MAX_BROADCAST_BYTES = 32 << 20

_TARGET_TREE_SIZE = 2048
_MAX_KEYS = 100
_SEARCHES_PER_TASK = 8


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the ``shingle_size``-word shingles, with A-Z
    lowercased. A shorter text forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False
    )
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return one row per document with its id, its ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest document id. ``shard_size`` limits a task's tree sizes and does not affect the result.

    Null and empty texts have fingerprint zero and are linked like any other; long texts are hashed in full. Tied
    bits resolve to 0. Duplicate rows each get a result, and ``component_id`` is null only if every id in the group
    is null. Empty input gives empty output. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size, doc_id, text)
    grouped = salted_lookup_join(
        fingerprints,
        _group_fingerprints(fingerprints, max_distance, shard_size),
        "fingerprint",
        "copies",
        col("id"),
    )
    return grouped.select(col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and identical rows are deduplicated.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size, doc_id, text)
    grouped = salted_lookup_join(
        fingerprints,
        _group_fingerprints(fingerprints, max_distance, SHARD_SIZE),
        "fingerprint",
        "copies",
        col("id"),
    )
    min_id_rows = (
        grouped.filter(col("id").eqNullSafe(col("component_id")))
        .groupBy("root", "id", "text_hash")
        .count()
    )
    representatives = min_id_rows.groupBy("root").agg(
        F.min(struct("text_hash", "id", "count")).alias("winner")
    )
    hash_col, id_col, count_col = temp_cols = [
        *map(unused_name, ("text_hash", "id", "rows"))
    ]
    representative_keys = materialize(
        representatives.select("winner.*").toDF(*temp_cols)
    )
    join_condition = column(doc_id).eqNullSafe(col(id_col)) & (
        xxhash64(text_bytes(text)) == col(hash_col)
    )
    deduplicated = docs.join(representative_keys, join_condition)
    if representative_keys.filter(col(count_col) > 1).count():
        deduplicated = deduplicated.dropDuplicates([id_col, hash_col])
    return deduplicated.drop(*temp_cols)


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges between ``fingerprint`` values that give the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    n_fingerprints = distinct_fingerprints.count()
    masks = build_key_masks(n_fingerprints, max_distance)
    blocking_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", explode(array(*blocking_keys)).alias("key")
    )
    entries = entries.withColumn(
        "shard", pmod("key", lit(1 + 2 * n_fingerprints * len(masks) // shard_size))
    )

    with_shard_sizes = salted_lookup_join(
        entries,
        materialize(entries.groupBy("shard").count()),
        "shard",
        "count",
        col("fingerprint"),
    )
    with_part_counts = with_shard_sizes.withColumn(
        "parts", ceil(col("count") / shard_size)
    )
    by_part = with_part_counts.withColumn(
        "part", pmod(xxhash64("fingerprint"), col("parts"))
    ).groupBy("shard", "part")
    forests = materialize(
        by_part.applyInArrow(
            _build_forest, "shard long, part long, parts long, forest binary"
        )
    )

    search_pairs = forests.selectExpr("forest AS tree", "forest AS query")
    split_shards = forests.filter("parts > 1")
    n_part_pairs, n_bytes = split_shards.agg(
        F.sum("part"), F.sum(length("forest"))
    ).first()
    if n_part_pairs:
        search_pairs = search_pairs.union(
            _pair_shard_parts(split_shards, n_part_pairs, n_bytes)
        )
    return search_pairs.mapInArrow(
        lambda batches: _search_forests(batches, max_distance), EDGE_SCHEMA
    )


def build_key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    Larger inputs get more and wider masks, which keeps the trees small as the corpus grows.
    """
    for n_blocks in count(max_distance + 1):
        key_bits = 64 * (n_blocks - max_distance) / n_blocks
        if (
            n_fingerprints <= _TARGET_TREE_SIZE * 2**key_bits
            or n_blocks == 64
            or math.comb(n_blocks + 1, max_distance) > _MAX_KEYS
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [*map(sum, combinations(block_masks, n_blocks - max_distance))], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_size: int, doc_id: str, text: str
) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(column(doc_id).alias("id"), text_bytes(text).alias("text"))
    hashed = add_computed_columns(
        texts,
        [col("text")],
        lambda content: (fingerprint(content, shingle_size),),
        "fingerprint long",
    )
    return materialize(
        hashed.select("id", xxhash64("text").alias("text_hash"), "fingerprint")
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint's row count (``copies``), component id and smallest connected fingerprint (``root``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, shard_size)
    parents = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(parents, "fingerprint", "left").withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    members = materialize(with_roots.drop("parent"))
    components = materialize(
        members.groupBy("root").agg(
            F.min("first").alias("component_id"), F.count("*").alias("size")
        )
    )
    with_component_ids = salted_lookup_join(
        members, components, "root", "size", col("fingerprint")
    )
    return materialize(
        with_component_ids.select("fingerprint", "copies", "root", "component_id")
    )


def _build_forest(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(
        entries["key"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    return (
        entries.select(["shard", "part", "parts"])
        .slice(0, 1)
        .append_column("forest", [[forest.to_bytes()]])
    )


def _pair_shard_parts(
    split_shards: DataFrame, n_part_pairs: int, n_bytes: int
) -> DataFrame:
    """Pair each part (``tree``) with every later part of its shard (``query``), distributed evenly across tasks."""
    n_partitions = max(core_count(split_shards), n_part_pairs // _SEARCHES_PER_TASK)
    pair_keys = ["shard", "earlier", "later"]
    trees = split_shards.filter("part < parts - 1").selectExpr(
        "shard", "part AS earlier", "parts", "forest AS tree"
    )
    queries = (
        split_shards.filter("part > 0")
        .selectExpr(
            "shard",
            "explode(sequence(0, part - 1)) AS earlier",
            "part AS later",
            "forest AS query",
        )
        .repartition(n_partitions, *pair_keys)
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return queries.join(broadcast(trees), ["shard", "earlier"]).select(
            "tree", "query"
        )
    replicated_trees = trees.selectExpr(
        "*", "explode(sequence(earlier + 1, parts - 1)) AS later"
    ).repartition(n_partitions, *pair_keys)
    return queries.join(replicated_trees.hint("merge"), pair_keys).select(
        "tree", "query"
    )


def _search_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["tree"], batch["query"], strict=True):
            index_forest, query_forest = (
                BKForest.from_bytes(forest.as_py()) for forest in pair
            )
            fingerprints, inverse_indices = np.unique(
                np.append(query_forest.fingerprints, index_forest.fingerprints),
                return_inverse=True,
            )
            labels = np.arange(len(fingerprints))
            for query_indices, node_indices in index_forest.search(
                query_forest.keys, query_forest.fingerprints, max_distance
            ):
                labels = union_components(
                    labels,
                    inverse_indices[query_indices],
                    inverse_indices[len(query_forest.keys) + node_indices],
                )
            has_parent = fingerprints[labels] != fingerprints
            yield pa.record_batch(
                {
                    "node": fingerprints[has_parent],
                    "parent": fingerprints[labels[has_parent]],
                }
            )
