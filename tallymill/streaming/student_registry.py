"""Maintain the student table from a stream of requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.parallel import core_count
from tallymill.sources.parquet import write_parquet
from tallymill.streaming.job import StreamJob

REQUESTS_PER_CORE = 1_000_000
