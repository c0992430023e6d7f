"""Train and save a classifier on a folder of labelled images, and use it to predict labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sequence, transform

from tallymill.operators.backbones import Backbone
from tallymill.operators.classifier import (
    SoftmaxHead,
    classification_metrics,
    encode_label,
)
from tallymill.operators.images import (
    class_index,
    embed_images,
    image_files,
    labelled_images,
    should_flip,
)
from tallymill.operators.minibatches import BatchSchedule, fit_in_batches
from tallymill.operators.training import Schedule, TrainingResult, fit_classifier
from tallymill.sources.folders import scan_files
from tallymill.sources.parquet import Table, write_parquet
from tallymill.sources.reports import write_reports

IMAGE_FILES = Table(
    "image_files", "file_path string, modified_at timestamp_ntz, file_bytes binary"
)
BACKBONE_FILTERS = Table(
    "backbone_filters", "filter_id bigint, bias float, kernel array<float>"
)

INBOX = "inbox/"
MIRROR_SEED = 42

# Full-batch (one update per epoch) or mini-batch (one update per batch) training.
AnyTrainingConfig = Schedule | BatchSchedule


@dataclass(frozen=True)
class TrainedClassifier:
    """Training artifacts: the ``features`` of each labelled image, the training history and the model path."""

    features: DataFrame
    training: TrainingResult
    model_path: str


def train_classifier(
    files: DataFrame,
    backbone: Backbone,
    out_dir: str,
    config: AnyTrainingConfig = Schedule(),
) -> TrainedClassifier:
    """Train a head on the frozen backbone's features and save the best epoch's head to ``out_dir/model``.

    Each epoch horizontally flips a different random half of the training images. The backbone runs once on
    each image and once on each flipped copy. The features are written to ``out_dir/features`` and are the
    only input the training loop reads.
    """
    embeddings = embed_images(
        labelled_images(files), backbone, also_mirrored=col("data_split") == "train"
    )
    features = write_parquet(embeddings, f"{out_dir}/features")
    epochs = sequence(lit(1), lit(config.epochs))
    examples = (
        features.filter("readable")
        .withColumnRenamed("mirrored_features", "variant_features")
        .withColumn(
            "variant_epochs",
            transform(epochs, lambda epoch: should_flip(MIRROR_SEED, epoch)),
        )
    )
    use_minibatches = isinstance(config, BatchSchedule)
    training = (
        fit_in_batches(examples, "file_path", config)
        if use_minibatches
        else fit_classifier(examples, config)
    )
    training.best.save(files.sparkSession, f"{out_dir}/model")
    return TrainedClassifier(features, training, f"{out_dir}/model")


def run_classifier_training(
    spark: SparkSession,
    images_path: str,
    backbone: Backbone,
    out_dir: str,
    config: AnyTrainingConfig = Schedule(),
) -> DataFrame:
    """Run :func:`train_classifier` on a folder, or a Parquet table of its files, and return the learning curves.

    Writes CSV reports to ``out_dir/reports``: the learning curves, the classes and their image counts, the
    unreadable files, and the saved model's per-class validation metrics.
    """
    classifier = train_classifier(
        scan_files(spark, images_path, "file_path"), backbone, out_dir, config
    )
    curves = learning_curves(spark, classifier.training)
    reports = {
        "learning_curves": lambda: curves.coalesce(1),
        "classes": lambda: class_index(classifier.features),
        "unreadable_files": lambda: classifier.features.filter("NOT readable").select(
            "file_path"
        ),
        "validation_by_class": lambda: validation_by_class(classifier),
    }
    write_reports(spark, reports, f"{out_dir}/reports")
    return curves


def learning_curves(spark: SparkSession, training: TrainingResult) -> DataFrame:
    """Return the update count, loss and accuracy after each epoch for the training and validation splits."""
    return training.curves(spark).withColumnRenamed("row_count", "image_count")


def validation_by_class(classifier: TrainedClassifier) -> DataFrame:
    """Load the saved model and compute its validation loss and accuracy per class.

    A class unseen in training has a null index and loss, and all of its images count as misclassified.
    """
    head = SoftmaxHead.load(classifier.features.sparkSession, classifier.model_path)
    label_index = encode_label(col("class_name"), head.class_names).alias("class_index")
    val_images = classifier.features.filter("readable AND data_split = 'val'").select(
        "class_name", label_index, "features"
    )
    metrics = classification_metrics(
        head.predict(val_images), label="class_index", by=["class_name", "class_index"]
    )
    return metrics.withColumnRenamed("row_count", "image_count")


def label_images(files: DataFrame, backbone: Backbone, head: SoftmaxHead) -> DataFrame:
    """Return ``predicted_class`` and ``confidence`` for each image in a table or stream, without flipping."""
    return head.predict(embed_images(image_files(files), backbone)).drop("scores")
