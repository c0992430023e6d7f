"""Serialize rows as JSON objects and parse JSON records with strict validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from tallymill.functions.evaluation import prevent_filter_pushdown
from tallymill.functions.names import column, quoted

_WRITE_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a single-line object in ``json_record``, keeping null fields and using ISO dates."""
    return df.select(to_json(struct("*"), _WRITE_OPTIONS).alias("json_record"))


def json_sink(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with UTF-8 JSON Lines and read the lines back as ``json_record``."""
    to_json_records(df).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).toDF("json_record")


def from_json_records(df: DataFrame, json_column: str, schema: str) -> DataFrame:
    """Parse ``json_column``, adding a column for each field of ``schema`` and an ``is_object`` validity flag.

    The input must be exactly one well-formed object; otherwise every field is null. Missing keys are null,
    extra keys are ignored, and duplicate keys take their last value. String fields accept only JSON strings;
    numbers and objects are not coerced.
    """
    fields = StructType.fromDDL(schema).fields
    variant_schema = ", ".join(f"{quoted(field.name)} variant" for field in fields)
    record = when(
        col("is_object"),
        from_json(column(json_column), variant_schema, _STRICT_OPTIONS),
    )
    return (
        df.withColumn(
            "is_object", prevent_filter_pushdown(_is_object(column(json_column)))
        )
        .withColumn("_record", prevent_filter_pushdown(record))
        .withColumns(
            {
                field.name: _cast_json_value(col("_record")[field.name], field.dataType)
                for field in fields
            }
        )
        .drop("_record")
    )


def _is_object(text: Column) -> Column:
    """Check that ``text`` is exactly one well-formed JSON object.

    Spark ignores trailing content after the first value and tolerates errors inside requested fields. To catch
    both, request none of the object's fields and wrap it in an array whose second element must parse as a
    sentinel. The sentinel is the hash of the input, so the input cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    objects = array_compact(
        F.slice(
            from_json(wrapped_json, "array<struct<_seal: string>>", _STRICT_OPTIONS),
            1,
            2,
        )
    )
    return get(objects, 1)["_seal"].eqNullSafe(sentinel)


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return when(schema_of_variant(value) == "STRING", value.cast("string"))
    return value.try_cast(data_type)
