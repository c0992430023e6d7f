"""Deterministic pseudo-random sampling by row key.

``rand`` depends on partitioning and row order, so its output may change when a task is retried. A seeded
hash gives the same value on every run, regardless of the table's physical layout.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

HASH_BITS = 60


def uniform_hash(seed: int, *key_cols: Column) -> Column:
    """Hash the key to an integer uniformly distributed over ``[0, 2 ** HASH_BITS)``."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *key_cols), 64 - HASH_BITS
    )


def bernoulli_by_key(probability: float, seed: int, *key_cols: Column) -> Column:
    """Return a boolean column that samples each key with the given probability."""
    return uniform_hash(seed, *key_cols) < int(probability * 2**HASH_BITS)
