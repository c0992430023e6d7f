"""Locate and read tokenizer vocabulary files on the driver."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tallymill.shipping import check_model_size


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast. Executors need no local copy."""
    check_model_size(spark, f"the tokenizer {path}", Path(path).stat().st_size)
    return Path(path).read_bytes()
