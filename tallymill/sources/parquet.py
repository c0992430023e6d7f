"""Parquet tables with an explicit schema, read in batch or streaming mode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.sources import filesystem

BATCH_BYTES_PER_CORE = 256 << 20

# Pass as ``files_per_batch`` to process all available files in a single micro-batch.
ALL_FILES = 2**31 - 1


@dataclass(frozen=True)
class Table:
    """A named input table. The explicit schema avoids reading file footers for schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``. It may be a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.scan(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read ``path`` as a stream that processes new files oldest first."""
        if filesystem.is_file(spark, path):
            # The file stream source treats any plain path as a directory, so pass a single file as a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return (
            create_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age; Spark's default skips those a week older than the newest.

    Without ``files_per_batch``, a backlog is split into micro-batches sized to the cluster, so that little
    work is lost if the query stops.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, based on the cluster's default parallelism."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
