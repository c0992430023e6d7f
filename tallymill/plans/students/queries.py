"""Named queries over ``students`` and ``student_requests``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tallymill.operators.serial_ids import append_with_ids, delete_by_key
from tallymill.plans.students.registry import (
    STUDENTS,
    export_students,
)
from tallymill.scratch import checkpoint, scratch_path
from tallymill.sources.parquet import ALL_FILES


def students_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the students as JSON and return each record with the values parsed back from it."""
    records = export_students(
        STUDENTS.read(spark, data_dir), scratch_path(spark, "students-json")
    )
    parsed_record = from_json(
        "json_record", "student_id bigint, name string, enrollment_date string"
    )
    return records.withColumn("record", parsed_record).selectExpr(
        "record.student_id",
        "json_record",
        "record.name AS student_name",
        "record.enrollment_date AS enrollment_text",
    )
