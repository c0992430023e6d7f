"""Full-batch training of a softmax head, with per-epoch learning curves.

Selecting the best epoch requires the weights between iterations, which MLlib's logistic regression does not
expose. Here each epoch is one Adam update on the full-batch gradient. Tasks compute the gradient, loss and
accuracy from cached features in a single pass, so only model-sized aggregates are transferred.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallymill.operators.arrow_stage import ArraySumAggregator
from tallymill.operators.classifier import SoftmaxHead, encode_label
from tallymill.shipping import check_model_size
from tallymill.sources.local import local_table

PHASES = ("train", "val")

# Adam's decay rates for the first and second moment estimates, and the epsilon that prevents division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

_CURVE_SCHEMA = """epoch int, phase string, row_count bigint, update_count bigint, loss double, accuracy double,
    is_best boolean"""


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters.

    With ``standardize``, optimization runs on features that are centered and scaled to a typical norm of 1,
    so a high learning rate is safe and a few epochs suffice. The resulting head still takes raw features.
    """

    epochs: int = 25
    rate: float = 0.3
    standardize: bool = True

    def __post_init__(self) -> None:
        if self.epochs < 1:
            raise ValueError("training needs at least one epoch")


class EpochMetrics(NamedTuple):
    """Metrics for one phase after an epoch. Loss and accuracy are ``None`` if the phase has no rows."""

    epoch: int
    phase: str
    row_count: int
    loss: float | None
    accuracy: float | None


@dataclass(frozen=True)
class TrainingResult:
    """The final head, the best head by validation accuracy (earliest on ties), and the training history."""

    last: SoftmaxHead
    best: SoftmaxHead
    best_epoch: int
    history: Sequence[EpochMetrics]
    update_counts: Sequence[int]

    @classmethod
    def from_epochs(
        cls, epochs: Iterable[tuple[SoftmaxHead, EpochMetrics, EpochMetrics, int]]
    ) -> Self:
        """Build a result from per-epoch ``(head, train metrics, validation metrics, update count)`` tuples."""
        history = []
        update_counts = []
        best_accuracy = -1.0
        for head, train_metrics, val_metrics, updates in epochs:
            history += [train_metrics, val_metrics]
            update_counts += [updates, 0]
            if (val_metrics.accuracy or 0.0) > best_accuracy:
                best_head = head
                best_epoch = val_metrics.epoch
                best_accuracy = val_metrics.accuracy or 0.0
        return cls(head, best_head, best_epoch, history, update_counts)

    def curves(self, spark: SparkSession) -> DataFrame:
        """Return the training history as a DataFrame, with ``is_best`` set on both rows of the best epoch."""
        rows = [
            (epoch, phase, row_count, updates, loss, accuracy, epoch == self.best_epoch)
            for (epoch, phase, row_count, loss, accuracy), updates in zip(
                self.history, self.update_counts, strict=True
            )
        ]
        return local_table(spark, rows, _CURVE_SCHEMA)


class Adam(NamedTuple):
    """Adam optimizer state.

    ``parameters`` has one row of weights per class, with the bias in the last column. ``momentum`` and
    ``energy`` are the first and second moment estimates.
    """

    steps: float
    parameters: np.ndarray
    momentum: np.ndarray
    energy: np.ndarray

    @classmethod
    def at_zero(cls, n_classes: int, width: int) -> Self:
        """Return the zero-initialized state."""
        return cls(0, *np.zeros((3, n_classes, width + 1)))

    def step(self, gradient: np.ndarray, learning_rate: float) -> "Adam":
        """Apply one Adam update and return the new state."""
        steps = self.steps + 1
        first_moment = BETA_1 * self.momentum + (1 - BETA_1) * gradient
        second_moment = BETA_2 * self.energy + (1 - BETA_2) * gradient**2
        direction = (
            first_moment
            / (1 - BETA_1**steps)
            / (np.sqrt(second_moment / (1 - BETA_2**steps)) + EPSILON)
        )
        return Adam(
            steps,
            self.parameters - learning_rate * direction,
            first_moment,
            second_moment,
        )


def fit_classifier(
    examples: DataFrame, config: Schedule = Schedule()
) -> TrainingResult:
    """Train a softmax head from zero-initialized weights, minimizing mean cross-entropy without regularization.

    ``examples`` has ``data_split`` (``train`` or ``val``), ``class_name`` and ``features``. It may also have
    ``variant_features`` with ``variant_epochs``, a per-epoch mask of when they replace ``features``.
    Classes come from the training rows, sorted by code point. Validation rows with unseen classes are
    dropped, and validation rows never affect the weights.
    """
    class_names, width = get_classes_and_feature_count(examples)
    cached = encode_labels(examples, class_names).persist()
    try:
        return TrainingResult.from_epochs(
            _run_gradient_descent(
                ArraySumAggregator(cached), class_names, width, config
            )
        )
    finally:
        cached.unpersist()


def get_classes_and_feature_count(examples: DataFrame) -> tuple[tuple[str, ...], int]:
    """Return the sorted training classes and the feature count, after checking the model size limit."""
    train_df = examples.filter("data_split = 'train' AND class_name IS NOT NULL")
    classes = train_df.groupBy("class_name").agg(F.max(size("features")).alias("width"))
    model_bytes = classes.selectExpr(
        "count(*) * 8 * (max(width) + 1) + sum(octet_length(class_name))"
    ).first()[0]
    check_model_size(examples.sparkSession, "the classifier", model_bytes or 0)
    feature_counts = dict(classes.collect())
    return tuple(sorted(feature_counts)), max(feature_counts.values(), default=0)


def encode_labels(
    examples: DataFrame, class_names: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Return ``is_train``, the encoded ``label``, features, variants and ``extra_cols``, dropping unknown classes."""
    encoded = examples.withColumn(
        "label", encode_label(col("class_name"), class_names)
    ).dropna(subset="label")
    feature_cols = [
        name
        for name in ("features", "variant_features", "variant_epochs")
        if name in examples.columns
    ]
    return encoded.select(
        (col("data_split") == "train").alias("is_train"),
        "label",
        *feature_cols,
        *extra_cols,
    )


def compute_metrics_and_gradient(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's ``[row count, total loss, correct predictions]`` and the gradient of the total loss."""
    inputs = np.column_stack([features, np.ones(len(labels))])
    label_idx = (np.arange(len(labels)), labels)
    logits = inputs @ parameters.T
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted_logits - np.log(
        np.exp(shifted_logits).sum(axis=1, keepdims=True)
    )
    errors = np.exp(log_probs)
    errors[label_idx] -= 1
    return (
        np.array(
            [
                len(labels),
                -log_probs[label_idx].sum(),
                np.sum(logits.argmax(axis=1) == labels),
            ]
        ),
        errors.T @ inputs,
    )


def build_epoch_metrics(epoch: int, phase: str, totals: np.ndarray) -> EpochMetrics:
    """Convert the totals from :func:`compute_metrics_and_gradient` to mean loss and accuracy."""
    count, loss, correct = totals[:3].tolist()
    return EpochMetrics(
        epoch,
        phase,
        int(count),
        loss / count if count else None,
        correct / count if count else None,
    )


def epoch_features(batch: pa.RecordBatch, width: int, epoch: int) -> np.ndarray:
    """Return a batch's feature matrix, substituting variants in the rows flagged for the zero-based ``epoch``."""
    features = batch["features"].flatten().to_numpy().reshape(len(batch), width).copy()
    if "variant_epochs" in batch.schema.names:
        epoch_masks = (
            batch["variant_epochs"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        use_variant = epoch_masks[:, epoch % epoch_masks.shape[1]]
        variants = batch["variant_features"].filter(use_variant)
        features[use_variant] = (
            variants.flatten().to_numpy().reshape(len(variants), width)
        )
    return features


def _run_gradient_descent(
    aggregator: ArraySumAggregator,
    class_names: tuple[str, ...],
    width: int,
    config: Schedule,
) -> Iterator[tuple]:
    mean, scale = (
        _compute_scaling_stats(aggregator, width)
        if config.standardize
        else (np.zeros(width), np.ones(width))
    )
    adam = Adam.at_zero(len(class_names), width)
    gradient, _ = _evaluate_epoch(aggregator, adam.parameters, mean, scale, epoch=0)
    for epoch in range(1, config.epochs + 1):
        adam = adam.step(gradient, config.rate)
        gradient, metrics = _evaluate_epoch(
            aggregator, adam.parameters, mean, scale, epoch
        )
        weights = adam.parameters[:, :-1] / scale
        yield SoftmaxHead(
            class_names, weights, adam.parameters[:, -1] - weights @ mean
        ), *metrics, 1


def _compute_scaling_stats(
    aggregator: ArraySumAggregator, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and scale of each feature over the training rows.

    Constant features are treated as having unit variance to avoid dividing by a near-zero scale.
    """

    def compute_moment_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = epoch_features(batch, width, epoch=0)[
            batch["is_train"].to_numpy(zero_copy_only=False)
        ]
        return np.concatenate(
            [[len(features)], features.sum(axis=0), (features**2).sum(axis=0)]
        )

    sums = aggregator.sum(compute_moment_sums, 1 + 2 * width)
    mean, mean_square = sums[1:].reshape(2, width) / max(sums[0], 1)
    variance = mean_square - mean**2
    return mean, np.sqrt(width * np.where(variance > 1e-12 * mean_square, variance, 1))


def _evaluate_epoch(
    aggregator: ArraySumAggregator,
    parameters: np.ndarray,
    mean: np.ndarray,
    scale: np.ndarray,
    epoch: int,
) -> tuple[np.ndarray, list[EpochMetrics]]:
    """Compute the next epoch's gradient and the train and validation metrics after ``epoch`` in a single pass."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = (epoch_features(batch, len(mean), epoch) - mean) / scale
        labels = batch["label"].to_numpy()
        is_train = batch["is_train"].to_numpy(zero_copy_only=False)
        train_totals, gradient = compute_metrics_and_gradient(
            features[is_train], labels[is_train], parameters
        )
        val_totals, _ = compute_metrics_and_gradient(
            features[~is_train], labels[~is_train], parameters
        )
        return np.concatenate([train_totals, val_totals, gradient.ravel()])

    *phase_totals, gradient_sum = np.split(
        aggregator.sum(compute_batch_sums, 6 + parameters.size), [3, 6]
    )
    metrics = [
        build_epoch_metrics(epoch, phase, totals)
        for phase, totals in zip(PHASES, phase_totals, strict=True)
    ]
    return (
        gradient_sum.reshape(parameters.shape) / max(metrics[0].row_count, 1),
        metrics,
    )
