"""Deterministic, hash-based train/test splitting."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, struct, when

from tallymill.functions.draws import HASH_BITS, bernoulli_by_key, uniform_hash
from tallymill.functions.names import column

MAX_ROWS_TO_SORT = 10_000

_BITS_PER_PASS = 10


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    test: float = 0.2,
    seed: int = 42,
    exact: bool = True,
) -> DataFrame:
    """Add ``data_split``: ``test`` for the rows whose unique keys have the lowest hashes, ``train`` for the rest.

    With ``exact``, the test set has exactly ``ceil(test * n)`` rows, at the cost of a few passes over the key
    columns. Otherwise each row is assigned to it with probability ``test``. Neither mode shuffles or sorts the table.
    """
    if not 0 <= test <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not at {test}")
    key_cols = [column(name) for name in key]
    if exact:
        sort_key = struct(uniform_hash(seed, *key_cols).alias("_draw"), *key_cols)
        is_test = _is_in_lowest_fraction(df, sort_key, Fraction(str(test)))
    else:
        is_test = bernoulli_by_key(test, seed, *key_cols)
    return df.withColumn("data_split", when(is_test, "test").otherwise("train"))


def _is_in_lowest_fraction(
    df: DataFrame, sort_key: Column, fraction: Fraction
) -> Column:
    """Return a predicate that selects the lowest ``fraction`` of rows by ``sort_key``.

    The cutoff is found by radix selection: each pass counts the hashes in 1,024 buckets and keeps the bucket
    containing the cutoff, until few enough rows remain to sort.
    """
    candidates = df.select(sort_key.alias("ticket"))
    rank = None
    for shift in range(HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = shiftright("ticket._draw", shift)
        bucket_counts = dict(candidates.groupBy(bucket).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(bucket_counts.values()))
        if rank == 0:
            return lit(False)
        bucket_id, rank = _find_rank_bucket(bucket_counts, rank)
        candidates = candidates.filter(bucket == bucket_id)
        if bucket_counts[bucket_id] <= MAX_ROWS_TO_SORT:
            break
    cutoff = candidates.orderBy("ticket").offset(rank - 1).first().ticket
    return sort_key <= struct(*map(lit, cutoff)).cast(
        candidates.schema["ticket"].dataType.toNullable()
    )


def _find_rank_bucket(bucket_counts: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the one-based ``rank`` and the relative rank within that bucket."""
    for bucket_id in sorted(bucket_counts):
        if rank <= bucket_counts[bucket_id]:
            return bucket_id, rank
        rank -= bucket_counts[bucket_id]
    raise ValueError("the table changed while it was being split")
