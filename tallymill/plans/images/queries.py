"""Named queries over ``image_files``, with ``backbone_filters`` as the frozen backbone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, get, inline, lit, posexplode

from tallymill.operators import images
from tallymill.operators.backbones import PatchFilters
from tallymill.operators.classifier import SoftmaxHead
from tallymill.operators.minibatches import BatchSchedule
from tallymill.operators.training import Schedule, fit_classifier
from tallymill.plans.images import classification
from tallymill.plans.images.classification import BACKBONE_FILTERS, IMAGE_FILES, INBOX
from tallymill.plans.images.readouts import CHANNEL_STATS, CHANNEL_SUMS, EDGE_SUMS
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.folders import stream_files
from tallymill.streaming.image_labels import ImageLabelStream

# Adam with its standard learning rate and no feature standardization.
PLAIN_ADAM = Schedule(rate=0.001, standardize=False)


def _load_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.labelled_images(IMAGE_FILES.read(spark, data_dir))


def _load_backbone(spark: SparkSession, data_dir: str) -> PatchFilters:
    return PatchFilters.from_table(BACKBONE_FILTERS.read(spark, data_dir))


def _embed_labelled_images(
    spark: SparkSession, data_dir: str, backbone: PatchFilters
) -> DataFrame:
    return images.embed_images(_load_labelled_images(spark, data_dir), backbone).filter(
        "readable"
    )


def _explode_by_filter(
    backbone: PatchFilters, df: DataFrame, array_col: str, value: str
) -> DataFrame:
    """Explode an array of per-filter values into one row per element, with its ``filter_id``."""
    filter_ids = lit(list(backbone.filter_ids)).cast("array<long>")
    exploded = df.select("*", posexplode(array_col).alias("place", value))
    return exploded.withColumn("filter_id", get(filter_ids, "place"))


def _train_and_reload_head(
    spark: SparkSession, data_dir: str, backbone: PatchFilters
) -> SoftmaxHead:
    files = IMAGE_FILES.read(spark, data_dir)
    classifier = classification.train_classifier(
        files, backbone, scratch_path(spark, "classifier")
    )
    return SoftmaxHead.load(spark, classifier.model_path)


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each labelled image is readable and, if so, its dimensions and per-channel sums."""
    return images.decode_images(_load_labelled_images(spark, data_dir), CHANNEL_SUMS)


def image_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's index and its readable image counts in the training and validation splits."""
    return images.class_index(image_folder_scan(spark, data_dir))


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel statistics for each labelled image after resizing to 224x224 pixels."""
    resized = images.resize_images(
        _load_labelled_images(spark, data_dir), readout=CHANNEL_STATS
    )
    return resized.select("file_path", inline("channels")).drop(
        "min_value", "max_value"
    )


def image_random_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which training images are flipped in the first epoch, with each output's pixel and edge sums."""
    flipped = images.flip_images(
        _load_labelled_images(spark, data_dir),
        classification.MIRROR_SEED,
        readout=EDGE_SUMS,
    )
    return flipped.filter("readable").drop("class_name", "readable")


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel statistics for each labelled image after normalizing it for the backbone."""
    normalized = images.normalize_images(
        _load_labelled_images(spark, data_dir), CHANNEL_STATS
    )
    return normalized.select("file_path", inline("channels")).drop("top_left_mean")


def image_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backbone features of each labelled image, one row per filter."""
    backbone = _load_backbone(spark, data_dir)
    features = _explode_by_filter(
        backbone,
        _embed_labelled_images(spark, data_dir, backbone),
        "features",
        "feature_value",
    )
    return features.select("file_path", "filter_id", "feature_value")


def classifier_head_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a head on the training images and return its weights. A null ``filter_id`` marks a class's bias."""
    backbone = _load_backbone(spark, data_dir)
    head = fit_classifier(
        materialize(_embed_labelled_images(spark, data_dir, backbone))
    ).last
    weights_with_bias = head.to_table(spark).withColumn(
        "weights", array_append("weights", col("bias"))
    )
    weights = _explode_by_filter(backbone, weights_with_bias, "weights", "weight")
    return weights.select("class_index", "filter_id", "class_name", "weight")


def classifier_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with plain Adam and no augmentation, save the best head and return the reproducible learning curves."""
    training = fit_classifier(
        materialize(
            _embed_labelled_images(spark, data_dir, _load_backbone(spark, data_dir))
        ),
        PLAIN_ADAM,
    )
    training.best.save(spark, scratch_path(spark, "best-head"))
    return classification.learning_curves(spark, training).drop("update_count")


def image_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, write its reports and return its learning curves."""
    backbone = _load_backbone(spark, data_dir)
    out_dir = scratch_path(spark, "classifier")
    curves = classification.run_classifier_training(
        spark, IMAGE_FILES.path(data_dir), backbone, out_dir
    )
    return curves.drop("update_count")


def image_minibatch_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier in mini-batches of 32 images, save it and return its learning curves."""
    backbone = _load_backbone(spark, data_dir)
    out_dir = scratch_path(spark, "classifier")
    return classification.run_classifier_training(
        spark, IMAGE_FILES.path(data_dir), backbone, out_dir, BatchSchedule()
    )


def classifier_validation_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class validation loss and accuracy for a saved and reloaded classifier."""
    files = IMAGE_FILES.read(spark, data_dir)
    out_dir = scratch_path(spark, "classifier")
    classifier = classification.train_classifier(
        files, _load_backbone(spark, data_dir), out_dir
    )
    return classification.validation_by_class(classifier)


def classifier_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and inbox images with a saved and reloaded classifier."""
    backbone = _load_backbone(spark, data_dir)
    files = IMAGE_FILES.read(spark, data_dir).filter(
        f"file_path LIKE 'val/%' OR file_path LIKE '{INBOX}%'"
    )
    predictions = classification.label_images(
        files, backbone, _train_and_reload_head(spark, data_dir, backbone)
    )
    valid_predictions = predictions.filter(
        f"readable AND (class_name IS NOT NULL OR file_path LIKE '{INBOX}%')"
    )
    return valid_predictions.select(
        "file_path", "class_name", "predicted_class", "confidence"
    )


def image_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox images as a stream with a saved and reloaded classifier."""
    backbone = _load_backbone(spark, data_dir)
    head = _train_and_reload_head(spark, data_dir, backbone)
    files = stream_files(spark, IMAGE_FILES.path(data_dir), "file_path")
    job = ImageLabelStream(spark, scratch_path(spark, "image-labels"), backbone, head)
    return job.catch_up(files.filter(col("file_path").startswith(INBOX)))
