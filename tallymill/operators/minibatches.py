"""Distributed mini-batch training of a softmax head with the Adam optimizer.

The training rows are randomly split into one partition per task. In every epoch each task reshuffles its rows
and trains from the same initial state; then the tasks' weights and moments are averaged (local SGD, Stich 2019).
The rows are shuffled across the cluster once, and each epoch exchanges only model-sized aggregates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.draws import uniform_hash
from tallymill.operators.arrow_stage import sum_partitions
from tallymill.operators.classifier import SoftmaxHead
from tallymill.operators.training import (
    Adam,
    TrainingResult,
    compute_metrics_and_gradient,
    get_classes_and_feature_count,
    epoch_features,
    encode_labels,
    build_epoch_metrics,
)


@dataclass(frozen=True)
class BatchSchedule:
    """Hyperparameters for mini-batch training.

    Rows are split into at most ``max_sequences`` partitions, so the weights do not depend on the cluster size.
    ``min_sequence_rows`` is the target minimum number of training rows per partition, since averaging models
    that have had few updates makes little progress.
    """

    epochs: int = 25
    batch_size: int = 32
    rate: float = 0.001
    seed: int = 42
    min_sequence_rows: int = 4096
    max_sequences: int = 256

    def __post_init__(self) -> None:
        if (
            min(
                self.epochs, self.batch_size, self.min_sequence_rows, self.max_sequences
            )
            < 1
        ):
            raise ValueError(
                "training needs at least one epoch and sequence, and a row in each batch and sequence"
            )


def fit_in_batches(
    examples: DataFrame, key: str, schedule: BatchSchedule = BatchSchedule()
) -> TrainingResult:
    """Fit a classifier like ``training.fit_classifier``, but with one update per mini-batch.

    The unique ``key`` column determines the row order. Training metrics are computed just before each batch's
    update, and validation metrics after each epoch.
    """
    class_names, num_features = get_classes_and_feature_count(examples)
    encoded_df = encode_labels(
        examples, class_names, uniform_hash(schedule.seed, col(key)).alias("ticket")
    )
    num_partitions = max(
        1,
        min(
            schedule.max_sequences,
            encoded_df.filter("is_train").count() // schedule.min_sequence_rows,
        ),
    )
    partitioned_df = encoded_df.repartition(num_partitions, "ticket").persist()
    try:
        return _train_epochs(
            partitioned_df, num_partitions, class_names, num_features, schedule
        )
    finally:
        partitioned_df.unpersist()


def _train_epochs(
    partitioned_df: DataFrame,
    num_partitions: int,
    class_names: tuple[str, ...],
    width: int,
    schedule: BatchSchedule,
) -> TrainingResult:
    def iter_epoch_results() -> Iterator[tuple]:
        # Each training pass also validates the previous epoch, so the last epoch needs an extra validation pass.
        optimizer, train_totals, _ = _run_epoch(
            partitioned_df,
            num_partitions,
            Adam.at_zero(len(class_names), width),
            0,
            schedule,
        )
        for epoch in range(1, schedule.epochs + 1):
            head = SoftmaxHead(
                class_names, optimizer.parameters[:, :-1], optimizer.parameters[:, -1]
            )
            epoch_df = (
                partitioned_df
                if epoch < schedule.epochs
                else partitioned_df.filter("NOT is_train")
            )
            optimizer, next_train_totals, val_totals = _run_epoch(
                epoch_df, num_partitions, optimizer, epoch, schedule
            )
            yield head, build_epoch_metrics(
                epoch, "train", train_totals
            ), build_epoch_metrics(epoch, "val", val_totals), int(train_totals[3])
            train_totals = next_train_totals

    return TrainingResult.from_epochs(iter_epoch_results())


def _run_epoch(
    df: DataFrame,
    num_partitions: int,
    initial_state: Adam,
    completed_epochs: int,
    schedule: BatchSchedule,
) -> tuple[Adam, np.ndarray, np.ndarray]:
    """Train for one epoch.

    Return the averaged optimizer state, the training metric totals with the update count, and the validation
    metric totals for ``initial_state``.
    """
    num_features = initial_state.parameters.shape[1] - 1

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        optimizer = initial_state
        train_totals = np.zeros(4)
        val_totals = np.zeros(3)
        for is_train, labels, features in _iter_minibatches(
            batches, num_features, completed_epochs, schedule.batch_size
        ):
            metrics, gradient = compute_metrics_and_gradient(
                features, labels, (optimizer if is_train else initial_state).parameters
            )
            if is_train:
                optimizer = optimizer.step(gradient / len(labels), schedule.rate)
                train_totals += [*metrics, 1]
            else:
                val_totals += metrics
        return np.concatenate(
            [
                train_totals,
                val_totals,
                train_totals[0] * np.append(optimizer.steps, optimizer[1:]),
            ]
        )

    shuffled_df = df.sortWithinPartitions(uniform_hash(completed_epochs, col("ticket")))
    totals = sum_partitions(
        shuffled_df,
        num_partitions,
        train_partition,
        8 + 3 * initial_state.parameters.size,
    )
    train_totals, val_totals, weighted_state_sum = np.split(totals, [4, 7])
    if not train_totals[0]:
        return initial_state, train_totals, val_totals
    mean_state = weighted_state_sum / train_totals[0]
    return (
        Adam(
            mean_state[0], *mean_state[1:].reshape(3, *initial_state.parameters.shape)
        ),
        train_totals,
        val_totals,
    )


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch],
    width: int,
    completed_epochs: int,
    batch_size: int,
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield ``(is_train, labels, features)`` batches.

    Training rows are buffered into batches of ``batch_size``; the last may be smaller. Validation rows are
    yielded as they arrive.
    """
    labels = np.zeros(0, int)
    features = np.zeros((0, width))
    for batch in batches:
        is_train = batch["is_train"].to_numpy(zero_copy_only=False)
        new_labels = batch["label"].to_numpy()
        new_features = epoch_features(batch, width, completed_epochs)
        yield False, new_labels[~is_train], new_features[~is_train]
        labels = np.append(labels, new_labels[is_train])
        features = np.vstack([features, new_features[is_train]])
        while len(labels) >= batch_size:
            yield True, labels[:batch_size], features[:batch_size]
            labels = labels[batch_size:]
            features = features[batch_size:]
    if len(labels):
        yield True, labels, features
