"""Join helpers for skewed keys."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.sources.local import local_table

ROWS_PER_SALT = 100_000

# Only the most frequent keys are salted. Any key beyond this limit has under 1/MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    ``lookup`` has one row per key, with that key's row count in ``df`` given by ``count_col``. It is read twice,
    so it should be materialized. ``salt_by`` is any expression that varies among rows with the same key. Salting
    is skipped if ``lookup`` is small enough to broadcast, since ``df`` is then not shuffled.
    """
    if is_below_broadcast_threshold(lookup):
        return df.join(lookup, key, "left")
    n_salts_col, salt_col = (
        f"{name}_{uuid.uuid4().hex[:8]}" for name in ("salts", "salt")
    )
    salt_counts = lookup.select(
        column(key), ceil(column(count_col) / rows_per_salt).alias(n_salts_col)
    )
    hot_key_rows = (
        salt_counts.filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_key_rows:
        return df.join(lookup, key, "left")
    hot_keys = broadcast(local_table(df.sparkSession, hot_key_rows, salt_counts.schema))
    n_salts = coalesce(n_salts_col, lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), n_salts)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop(n_salts_col)
        .join(salted_lookup.drop(n_salts_col), [key, salt_col], "left")
        .drop(salt_col)
    )


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
