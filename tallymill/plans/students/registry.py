"""The student table and the requests that have been applied to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.serial_ids import assign_next_ids, seed_table
from tallymill.sources.json import json_sink
from tallymill.sources.local import local_table
from tallymill.sources.parquet import Table, write_parquet

STUDENTS = Table(
    "students", "student_id bigint, student_name string, enrollment_date date"
)
_APPLIED_BATCHES_PROPERTY = "applied_batches"


def export_students(students: DataFrame, path: str) -> DataFrame:
    """Write the students as JSON records with ``student_id``, ``name`` and ``enrollment_date``; return the records."""
    return json_sink(
        students.select(
            "student_id", col("student_name").alias("name"), "enrollment_date"
        ),
        path,
    )
