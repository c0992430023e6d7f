"""Broadcast models to executors, subject to a size limit set in the session config."""

from collections.abc import Callable

from pyspark.sql import SparkSession

MAX_MODEL_BYTES_SETTING = "spark.tallymill.maxModelBytes"
DEFAULT_MAX_MODEL_BYTES = 512 << 20


def check_model_size(spark: SparkSession, description: str, n_bytes: int) -> None:
    """Raise ``ValueError`` if a model exceeds the size limit. Call this before collecting the model."""
    max_bytes = int(
        spark.conf.get(MAX_MODEL_BYTES_SETTING, str(DEFAULT_MAX_MODEL_BYTES))
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"{description} would take {n_bytes:,} bytes in every task; {MAX_MODEL_BYTES_SETTING} is {max_bytes:,}"
        )


def broadcast_model[D, M](
    spark: SparkSession, data: D, build_model: Callable[[D], M]
) -> Callable[[], M]:
    """Broadcast ``data`` and return a function that tasks call to get ``build_model(data)``.

    ``data`` must be plain data whose size has already been checked. Each Python worker builds the model once
    and caches it in the broadcast value for reuse across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_model():
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = build_model(cache["data"])
        return cache["model"]

    return get_model
