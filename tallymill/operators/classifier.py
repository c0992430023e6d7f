"""Prediction, evaluation and persistence for a linear softmax classifier over feature vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    element_at,
    exp,
    get,
    lit,
    log,
    nullif,
    size,
)

from tallymill.functions.evaluation import prevent_filter_pushdown
from tallymill.functions.names import quoted
from tallymill.shipping import check_model_size
from tallymill.sources.local import local_table

_MODEL_SCHEMA = "class_index int, class_name string, bias double, weights array<double>"
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True, eq=False)
class SoftmaxHead:
    """A linear classification head that computes class scores as ``weights @ features + biases``."""

    class_names: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with ``class_index``, ``class_name``, ``bias`` and ``weights``."""
        class_rows = zip(
            self.class_names, self.biases.tolist(), self.weights, strict=True
        )
        return local_table(
            spark,
            [(index, *row) for index, row in enumerate(class_rows)],
            _MODEL_SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its class names to Parquet, overwriting any existing model."""
        self.to_table(spark).coalesce(1).write.parquet(path, "overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SoftmaxHead":
        """Load a model written to ``path`` by :meth:`save`."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        check_model_size(
            spark,
            f"the classifier {path}",
            8 * (model_df.agg(F.sum(size("weights"))).first()[0] or 0),
        )
        rows = sorted(model_df.collect())
        weights = np.array([row.weights for row in rows])
        biases = np.array([row.bias for row in rows])
        return cls(tuple(row.class_name for row in rows), weights, biases)

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace ``features_col`` with per-class ``scores``, the ``predicted_class`` and its ``confidence``.

        Ties resolve to the lowest class index. All three columns are null for null features. Identical
        features produce identical results regardless of batching.
        """
        weights, biases = self.weights, self.biases

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    vectors = batch.slice(start, _ROWS_PER_BATCH)
                    matrix = (
                        vectors.flatten()
                        .to_numpy()
                        .reshape(len(vectors) - vectors.null_count, weights.shape[1])
                    )
                    # Use einsum because matmul's summation order depends on a row's position in the batch.
                    scores = np.einsum("rf,cf->rc", matrix, weights) + biases
                    offsets = np.append(0, np.cumsum(vectors.is_valid())) * len(biases)
                    yield pa.ListArray.from_arrays(
                        offsets, scores.ravel(), mask=vectors.is_null()
                    )

        scores = (
            arrow_udf(score_batches, "array<double>")(features_col)
            if len(biases)
            else lit(None).cast("array<double>")
        )
        argmax_position = array_position("scores", col("_top")).cast("int")
        return (
            df.withColumn("scores", prevent_filter_pushdown(scores))
            .drop(features_col)
            .withColumn("_top", array_max("scores"))
            .withColumn(
                "predicted_class",
                element_at(_name_array(self.class_names), argmax_position),
            )
            .withColumn("confidence", 1 / _softmax_denominator("scores", "_top"))
            .drop("_top")
        )


def encode_label(class_name: Column, class_names: Sequence[str]) -> Column:
    """Return the zero-based index of ``class_name`` in ``class_names``, or null for an unknown class."""
    return (
        nullif(array_position(_name_array(class_names), class_name), lit(0)).cast("int")
        - 1
    )


def classification_metrics(
    df: DataFrame,
    scores_col: str = "scores",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``correct_count``, mean cross-entropy ``loss`` and ``accuracy`` per group.

    A row is correct if its label is the argmax of its scores. Rows with a null label count as incorrect and
    are excluded from the loss.
    """
    label_score = get(scores_col, label)
    loss = col("_top") + log(_softmax_denominator(scores_col, "_top")) - label_score
    is_correct = array_position(scores_col, col("_top")) == col(label) + 1
    return (
        df.withColumn("_top", array_max(scores_col))
        .groupBy(*map(quoted, by))
        .agg(
            count("*").alias("row_count"),
            count_if(is_correct).alias("correct_count"),
            avg(loss).alias("loss"),
            (count_if(is_correct) / nullif(count("*"), lit(0))).alias("accuracy"),
        )
    )


def _name_array(class_names: Sequence[str]) -> Column:
    return lit(list(class_names)).cast("array<string>")


def _softmax_denominator(scores_col: str, max_score_col: str) -> Column:
    """Compute the softmax denominator, subtracting the max score so the exponentials cannot overflow."""
    return aggregate(
        scores_col, lit(0.0), lambda acc, score: acc + exp(score - col(max_score_col))
    )
