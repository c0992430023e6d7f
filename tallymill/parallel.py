"""Helpers for improving cluster utilization with inputs of few partitions or jobs with many independent outputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8


def fits_one_wave(df: DataFrame) -> bool:
    """Return whether all tasks of a scan can run concurrently, so the slowest task determines its runtime.

    Always False for a streaming DataFrame; check each micro-batch instead.
    """
    return not df.isStreaming and df.rdd.getNumPartitions() <= core_count(df)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan that could leave most cores idle. Use before expensive per-row work."""
    if fits_one_wave(df) and 2 * _min_scan_parallelism(df) <= core_count(df):
        return df.repartition(core_count(df))
    return df


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _min_scan_parallelism(df: DataFrame) -> int:
    """Return the partition count capped at the file count, since a Parquet file's rows may all be in one split."""
    num_partitions = df.rdd.getNumPartitions()
    return min(num_partitions, len(df.inputFiles()) or num_partitions)
