"""Table definitions and ingestion for phone specs, supplied as one large raw table or as separate CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallymill.functions.numbers import to_integer
from tallymill.sources.parquet import Table, write_parquet
from tallymill.sources.raw_csv import read_records, split_files

MARKETS = ("pakistan", "india", "china", "usa", "dubai")
PRICE_COLUMNS = tuple(f"launched_price_{market}" for market in MARKETS)
TEXT_COLUMNS = (
    "company_name",
    "model_name",
    "mobile_weight",
    "ram",
    "front_camera",
    "back_camera",
    "processor",
    "battery_capacity",
    "screen_size",
    *PRICE_COLUMNS,
)
DATA_COLUMNS = (*TEXT_COLUMNS, "launched_year")
DATA_SCHEMA = (
    ", ".join(f"{name} string" for name in TEXT_COLUMNS) + ", launched_year bigint"
)

PHONE_SPECS = Table("phone_specs", f"line_no bigint, {DATA_SCHEMA}")
SPEC_FILES = Table(
    "spec_files", "file_name string, arrived_at timestamp_ntz, file_bytes binary"
)
SPEC_UPLOADS = Table(
    "spec_uploads", "piece_id bigint, file_name string, piece_bytes binary"
)

# Keys that identify and order records in the specs table and in the CSV files. They are not data columns.
SPECS_KEY = ("line_no",)
FILE_KEY = ("file_name", "record_no")


def spec_records(splits: DataFrame) -> DataFrame:
    """Parse the output of ``raw_csv.split_files`` into the fifteen data columns, keeping invalid records."""
    records = read_records(splits, DATA_COLUMNS)
    return records.withColumn("launched_year", to_integer(col("launched_year")))


def store_records(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with parsed records and read back the accepted ones.

    Accepted records go to the ``status=accepted`` partition. Rejected records are quarantined in
    ``status=rejected`` with their file name, record number, reject reason and raw text.
    """
    status = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
    written_df = write_parquet(
        records.withColumn("status", status), path, partition_by="status"
    )
    return written_df.filter(col("status") == "accepted").drop(
        "reject_reason", "rejected_text", "status"
    )


def ingest_spec_files(files: DataFrame, path: str) -> DataFrame:
    """Parse the files once, write them to ``path`` with :func:`store_records` and return the accepted records."""
    return store_records(spec_records(split_files(files)), path)
