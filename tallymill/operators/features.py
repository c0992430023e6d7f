"""Feature engineering for cleaned tables: scaling, one-hot encoding and column role assignment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from tallymill.functions.names import column, quoted
from tallymill.operators.cleaning import select_columns
from tallymill.operators.ordering import add_row_numbers, custom_sort_key
from tallymill.operators.profiling import column_ranges
from tallymill.scratch import materialize
from tallymill.sources.local import local_table


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to the range [0, 1], skipping absent and non-numeric ones.

    A constant column becomes 0, and nulls stay null.
    """
    scaled_exprs = {}
    numeric_cols = select_columns(df, kind="numeric", names=columns).columns
    for name, (min_value, max_value) in column_ranges(df, numeric_cols).items():
        if min_value is not None:
            scaled_exprs[name] = (column(name) - min_value) / (
                max_value - min_value or 1.0
            )
    return df.withColumns(scaled_exprs)


def indicator_name(column_name: Column, level: Column) -> Column:
    """Build the indicator name for a categorical level, such as ``processor_X1``."""
    return concat(column_name, lit("_"), level)


@dataclass(frozen=True)
class OneHot:
    """A one-hot encoder for text columns of any cardinality.

    ``levels`` is a lookup table with ``column_name``, ``level``, ``indicator`` (the indicator's name) and a
    zero-based ``index``, ordered by column and then by code point. It is kept as a materialized table, which
    Spark broadcasts only if it is small enough.
    """

    columns: tuple[str, ...]
    levels: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Fit the encoder by indexing the distinct non-null values of ``columns``."""
        distinct_df = (
            df.unpivot([], list(map(quoted, columns)), "column_name", "level")
            .dropna()
            .distinct()
        )
        order_by = [custom_sort_key("column_name", columns), "level"]
        levels_df = materialize(
            add_row_numbers(distinct_df, order_by, "index", start=0).select(
                "column_name",
                "level",
                indicator_name(col("column_name"), col("level")).alias("indicator"),
                col("index").cast("int"),
            )
        )
        return cls(tuple(columns), levels_df, levels_df.count())

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with the ``<column>_indicator`` and ``<column>_index`` of its level.

        Both are null for a null or unseen level. ``indicators`` holds the full encoding as a sparse :meth:`vector`.
        """
        for name in self.columns:
            lookup_df = self.levels.filter(col("column_name") == name).select(
                col("level").alias(name),
                col("indicator").alias(f"{name}_indicator"),
                col("index").alias(f"{name}_index"),
            )
            df = df.join(lookup_df, name, "left").drop(name)
        return df.withColumn("indicators", self.vector())

    def vector(self, numeric_cols: Sequence[str] = ()) -> Column:
        """Assemble a sparse vector from encoded rows: ``numeric_cols`` (NaN where null), then the indicators.

        The vector is a struct of its ``size`` and the ``indices`` and ``values`` of its active entries.
        """
        active_indices = array_compact(
            array(*(column(f"{name}_index") for name in self.columns))
        )
        indices = concat(
            lit(list(range(len(numeric_cols)))),
            transform(active_indices, lambda i: i + len(numeric_cols)),
        )
        numeric_values = array(
            *(coalesce(column(name), lit(float("nan"))) for name in numeric_cols)
        )
        values = concat(numeric_values, array_repeat(lit(1.0), F.size(active_indices)))
        size = lit(len(numeric_cols) + self.width)
        return struct(
            size.alias("size"), indices.alias("indices"), values.alias("values")
        )


@dataclass(frozen=True)
class ColumnRoles:
    """The modelling role of each column in a table.

    ``siblings`` measure the same quantity as the target and would cause target leakage. ``text`` columns hold
    free text that is not encoded. Both are excluded from the features, as is the key.
    """

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    key: tuple[str, ...]
    siblings: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def assign(
        cls,
        df: DataFrame,
        target: str,
        sibling_substring: str,
        categorical_cols: Sequence[str],
        key: Sequence[str] = (),
    ) -> "ColumnRoles":
        """Assign a role to each column.

        Siblings have ``sibling_substring`` in their name. If ``target`` is absent, the first sibling is used instead.
        """
        candidates_df = df.drop(*key, *categorical_cols)
        related_cols = select_columns(candidates_df, contains=sibling_substring).columns
        if target not in candidates_df.columns:
            if not related_cols:
                raise ValueError(
                    f"there is no column {target}, and none with {sibling_substring!r} in its name"
                )
            target = related_cols[0]
        remaining_df = candidates_df.drop(target, *related_cols)
        numeric_cols = select_columns(remaining_df, kind="numeric").columns
        return cls(
            target,
            tuple(numeric_cols),
            tuple(categorical_cols),
            tuple(key),
            siblings=tuple(name for name in related_cols if name != target),
            text=tuple(
                name for name in remaining_df.columns if name not in numeric_cols
            ),
        )


def features_and_target(
    df: DataFrame, roles: ColumnRoles, encoder: OneHot
) -> DataFrame:
    """Return the key columns, sparse ``features`` vector and ``target`` for each row."""
    features = encoder.vector(roles.numeric).alias("features")
    return encoder.encode(df).select(
        *map(quoted, roles.key), features, column(roles.target).alias("target")
    )


def describe_roles(
    roles: ColumnRoles, encoder: OneHot, sibling_role: str = "sibling"
) -> DataFrame:
    """List each column and indicator with its ``column_role`` and feature vector index, ``feature_no``."""
    excluded_by_role = {
        "target": [roles.target],
        sibling_role: roles.siblings,
        "key": roles.key,
        "text": roles.text,
    }
    rows = [
        (name, role, None) for role, names in excluded_by_role.items() for name in names
    ]
    rows += [(name, "feature", index) for index, name in enumerate(roles.numeric)]
    indicators_df = encoder.levels.select(
        "indicator", lit("feature"), col("index") + len(roles.numeric)
    )
    schema = "column_name string, column_role string, feature_no int"
    return local_table(encoder.levels.sparkSession, rows, schema).union(indicators_df)


def to_ml_vector(vector: Column) -> Column:
    """Convert this module's sparse vector struct to an MLlib vector.

    Converting through JSON supports any vector size and avoids the per-level metadata that MLlib's encoders keep.
    """
    udt_struct = vector.withField("type", lit(0)).alias("vector")
    return from_json(
        to_json(struct(udt_struct)), StructType([StructField("vector", VectorUDT())])
    )["vector"]
