"""Read input files as rows of a batch or streaming DataFrame.

A path ending in ``.parquet`` is a table of files, the preferred format for large numbers of small files. Any other
path is a directory tree whose files are named by relative path. Spark's file sources skip empty files and names
starting with ``.`` or ``_``, so tasks list and read the tree through Arrow's file systems instead: local and mounted
directories, S3, GCS, Azure and, with libhdfs, HDFS. The listing is a table and is never collected to the driver.
"""

import math
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from tallymill.operators.arrow_stage import map_partition_batches
from tallymill.parallel import core_count
from tallymill.scratch import scratch_path
from tallymill.sources import filesystem, parquet
from tallymill.sources.csv_pieces import pieces_in_order
from tallymill.sources.local import local_table
from tallymill.sources.parquet import Table

CHUNK_BYTES = 4 << 20

_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 256 << 10

_LISTING = Table(
    "listing",
    "name string, path string, size bigint, modified bigint, is_folder boolean",
)


def scan_files(spark: SparkSession, path: str, name_column: str) -> DataFrame:
    """Return the name and ``file_bytes`` of each file at ``path``. Filtering by name avoids reading other files."""
    if _is_table(path):
        return _binary_files_table(name_column).scan(spark, path)
    return _with_content(
        _repartition_listing(list_files(spark, path)), path, name_column
    )


def scan_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size at ``path`` into the input format of ``raw_csv.split_files``.

    A table must have ``file_name`` and either whole ``file_bytes`` or ``piece_bytes`` chunks ordered by ``piece_id``.
    """
    if _is_table(path):
        df = spark.read.parquet(path)
        return (
            pieces_in_order(df)
            if "piece_bytes" in df.columns
            else df.select("file_name", "file_bytes")
        )
    offsets = explode(sequence(lit(0), col("size") - 1, lit(CHUNK_BYTES)))
    offsets_df = list_files(spark, path).filter("size > 0").withColumn("part", offsets)
    chunks_df = _repartition_listing(
        offsets_df.withColumn(
            "size", least(col("size") - col("part"), lit(CHUNK_BYTES))
        )
    )
    content = _read_bytes(filesystem.qualify_path(spark, path), col("part"))
    return chunks_df.select(
        col("name").alias("file_name"), "part", content.alias("piece_bytes")
    )


def stream_files(
    spark: SparkSession,
    path: str,
    name_column: str,
    files_per_batch: int | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Read the files at ``path`` as a stream that picks up new files.

    For a directory, the stream reads the file log in ``log_dir``, which must be retained for the job to resume.
    Existing files are logged immediately; call :func:`log_new_files` while the stream runs to log later ones.
    """
    if _is_table(path):
        return _binary_files_table(name_column).stream(spark, path, files_per_batch)
    if log_dir is None:
        raise ValueError(
            "a folder can only be streamed with a log_dir for its arrivals"
        )
    log_new_files(spark, path, log_dir, files_per_batch)
    log_stream = _LISTING.stream(spark, log_dir, files_per_batch=1)
    return _with_content(
        log_stream.repartition(core_count(log_stream)), path, name_column
    )


def log_new_files(
    spark: SparkSession, path: str, log_dir: str, files_per_batch: int | None = None
) -> None:
    """Append newly discovered files to the file log, writing one log file per batch. Does nothing for tables."""
    if _is_table(path):
        return
    new_files = list_files(spark, path, f"{log_dir}-listing")
    if log_exists := filesystem.exists(spark, log_dir):
        new_files = new_files.join(_LISTING.scan(spark, log_dir), "name", "anti")
    n_files, n_bytes = _count_files_and_bytes(new_files)
    if n_files or not log_exists:
        n_batches = (
            n_files / files_per_batch
            if files_per_batch
            else n_bytes / parquet.get_max_batch_bytes(spark)
        )
        batched_files = new_files.repartitionByRange(
            max(1, math.ceil(n_batches)), "modified", "name"
        )
        batched_files.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            log_dir, "append"
        )


def list_files(
    spark: SparkSession, path: str, work_dir: str | None = None
) -> DataFrame:
    """List each file's ``name``, ``path`` and ``size``, traversing ``path`` breadth-first on the executors."""
    root = filesystem.qualify_path(spark, path)
    work_dir = work_dir or scratch_path(spark, "listing")
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"there is nothing at {path}")

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base_path = _resolve_arrow_filesystem(root)
        for directory in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            path_info = fs.get_file_info(
                posixpath.join(base_path, directory) if directory else base_path
            )
            entries = (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path_info.path))
            )
            # Skip the checksum sidecar that Hadoop creates for each local file it writes.
            checksum_names = {f".{entry.base_name}.crc" for entry in entries}
            for entry in entries:
                if entry.base_name not in checksum_names and entry.type in (
                    FileType.File,
                    FileType.Directory,
                ):
                    name = posixpath.join(directory, entry.base_name)
                    yield name, entry.path, entry.size, entry.mtime_ns, not entry.is_file

    pending_dirs = local_table(spark, [("",)], "name string")
    level_paths = []
    while not pending_dirs.isEmpty():
        level_paths.append(f"{work_dir}/level-{len(level_paths)}")
        level_df = map_partition_batches(
            pending_dirs.repartition(core_count(pending_dirs)),
            list_entries,
            _LISTING.schema,
        )
        pending_dirs = (
            parquet.write_parquet(level_df, level_paths[-1])
            .filter("is_folder")
            .select("name")
        )
    return (
        spark.read.schema(_LISTING.schema).parquet(*level_paths).filter("NOT is_folder")
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _binary_files_table(name_column: str) -> Table:
    return Table("files", f"{name_column} string, file_bytes binary")


def _count_files_and_bytes(listing: DataFrame) -> tuple[int, int]:
    n_files, n_bytes = listing.agg(
        count("*"), F.sum(col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    return n_files, n_bytes or 0


def _repartition_listing(listing: DataFrame) -> DataFrame:
    return listing.repartition(
        max(core_count(listing), _count_files_and_bytes(listing)[1] // _BYTES_PER_TASK)
    )


def _with_content(listing: DataFrame, path: str, name_column: str) -> DataFrame:
    content = _read_bytes(filesystem.qualify_path(listing.sparkSession, path), lit(0))
    return listing.select(col("name").alias(name_column), content.alias("file_bytes"))


def _read_bytes(root: str, offset: Column) -> Column:
    """Build a column that reads ``size`` bytes from each file in a listing, starting at ``offset``."""

    def read_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, _ = _resolve_arrow_filesystem(root)
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(byte_range["path"]) as file:
                yield pa.array(
                    [file.read_at(byte_range["size"], byte_range["offset"])],
                    pa.binary(),
                )

    return arrow_udf(read_ranges, "binary")(
        struct("path", "size", offset.alias("offset"))
    )


def _resolve_arrow_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", root
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
