"""Labelling, decoding, preprocessing and embedding of images stored as ``file_path`` and ``file_bytes`` rows.

A preprocessed image has about 150,000 values, often 100 times its file size. Each operator therefore goes from
file bytes to its result within one task, and an :class:`ImageOutputSpec` selects the output columns. Every
operator replaces ``file_bytes`` with ``readable`` and its outputs, which are null for an unreadable file.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, regexp_extract, when

from tallymill.functions import pixels
from tallymill.functions.draws import bernoulli_by_key
from tallymill.operators.arrow_stage import compute_columns
from tallymill.operators.backbones import Backbone
from tallymill.operators.ordering import add_row_numbers
from tallymill.parallel import repartition_small_scan

# Image file extensions, matched case-insensitively.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "ppm", "pgm", "tif", "tiff", "webp")
BATCH_SIZE = 32

_LABELLED_PATH_PATTERN = r"\A(train|val)/([^/]+)/"


@dataclass(frozen=True)
class ImageOutputSpec:
    """The schema of the output columns and a function that extracts their values from an image."""

    fields: str
    read: Callable[[np.ndarray], dict]


def _image_to_row(image: np.ndarray) -> dict:
    return {
        "height": image.shape[1],
        "width": image.shape[2],
        "pixels": image.astype(np.float32).ravel(),
    }


FULL_IMAGE_OUTPUT = ImageOutputSpec(
    "height int, width int, pixels array<float>", _image_to_row
)


def image_files(files: DataFrame) -> DataFrame:
    """Filter to files with an image extension.

    ``data_split`` and ``class_name`` are parsed from paths under ``train/<class>/`` or ``val/<class>/``.
    Both are null for any other path.
    """
    path = col("file_path")
    split, class_name = (
        when(
            path.rlike(_LABELLED_PATH_PATTERN),
            regexp_extract(path, _LABELLED_PATH_PATTERN, n),
        )
        for n in (1, 2)
    )
    images = files.filter(path.rlike(rf"(?i)\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z"))
    return images.select(
        path, split.alias("data_split"), class_name.alias("class_name"), "file_bytes"
    )


def labelled_images(files: DataFrame) -> DataFrame:
    """Return the :func:`image_files` that have a split and a class."""
    return image_files(files).filter(col("class_name").isNotNull())


def decode_images(
    images: DataFrame, readout: ImageOutputSpec = FULL_IMAGE_OUTPUT
) -> DataFrame:
    """Decode each image to RGB without further preprocessing."""
    return _transform_images(images, lambda image: image, readout)


def resize_images(
    images: DataFrame,
    height: int = pixels.MODEL_INPUT_SIZE,
    width: int = pixels.MODEL_INPUT_SIZE,
    readout: ImageOutputSpec = FULL_IMAGE_OUTPUT,
) -> DataFrame:
    """Resize each image with bilinear interpolation, keeping pixel values in the range [0, 255]."""
    return _transform_images(
        images, partial(pixels.resize, height=height, width=width), readout
    )


def normalize_images(
    images: DataFrame, readout: ImageOutputSpec = FULL_IMAGE_OUTPUT
) -> DataFrame:
    """Resize and standardise each image into the channel-first input that a frozen model expects."""
    return _transform_images(images, pixels.model_input, readout)


def should_flip(seed: int, epoch: Column, probability: float = 0.5) -> Column:
    """Return whether to flip an image, deterministically by seed, epoch and path. Only training images are flipped."""
    return col("data_split").eqNullSafe("train") & bernoulli_by_key(
        probability, seed, epoch, col("file_path")
    )


def flip_images(
    images: DataFrame,
    seed: int,
    epoch: int = 1,
    probability: float = 0.5,
    readout: ImageOutputSpec = FULL_IMAGE_OUTPUT,
) -> DataFrame:
    """Apply random horizontal flips to training images and add a ``flipped`` flag."""

    def maybe_flip(image: np.ndarray, flipped: bool) -> np.ndarray:
        return pixels.flip_horizontal(image) if flipped else image

    flip_flag = should_flip(seed, lit(epoch), probability)
    return _transform_images(
        images.withColumns({"flipped": flip_flag, "_flip": flip_flag}),
        maybe_flip,
        readout,
        "_flip",
    )


def embed_images(
    images: DataFrame,
    backbone: Backbone,
    batch_size: int = BATCH_SIZE,
    also_mirrored: Column | None = None,
) -> DataFrame:
    """Extract ``features`` by running a frozen backbone over the normalised images.

    Rows that satisfy ``also_mirrored`` also get ``mirrored_features`` for the horizontally flipped image, so
    that training can sample new flips in every epoch without rerunning the backbone.
    """

    def embed_batch(contents: list[bytes], mirror_flags: list[bool]) -> list[dict]:
        rows, output_slots = [{} for _ in contents], []

        def iter_model_inputs() -> Iterator[np.ndarray]:
            for row, content, include_mirrored in zip(
                rows, contents, mirror_flags, strict=True
            ):
                image = pixels.decode(content)
                row["readable"] = image is not None
                if row["readable"]:
                    preprocessed = pixels.model_input(image)
                    output_slots.append((row, "features"))
                    yield preprocessed
                    if include_mirrored:
                        output_slots.append((row, "mirrored_features"))
                        yield pixels.flip_horizontal(preprocessed)

        embeddings = list(backbone(iter_model_inputs()))
        for (row, name), embedding in zip(output_slots, embeddings, strict=True):
            row[name] = np.asarray(embedding, dtype=float)
        return rows

    flagged_df = repartition_small_scan(images).withColumn(
        "_mirrored", lit(False) if also_mirrored is None else also_mirrored
    )
    output_schema = (
        "readable boolean, features array<double>, mirrored_features array<double>"
    )
    embedded_df = compute_columns(
        flagged_df, ["file_bytes", "_mirrored"], embed_batch, output_schema, batch_size
    )
    return (
        embedded_df.drop("mirrored_features") if also_mirrored is None else embedded_df
    )


def class_index(images: DataFrame) -> DataFrame:
    """Return ``class_index``, ``train_count`` and ``val_count`` for each ``class_name`` with a readable image.

    Classes with a training image are indexed from 0 in code point order; the others have a null index.
    """
    counts_df = (
        images.filter("readable")
        .groupBy("class_name")
        .agg(
            *(
                count_if(col("data_split") == split).alias(f"{split}_count")
                for split in ("train", "val")
            )
        )
    )
    has_no_train_images = col("train_count") == 0
    indexed_df = add_row_numbers(
        counts_df, [has_no_train_images, "class_name"], "class_index", start=0
    )
    index = when(~has_no_train_images, col("class_index").cast("int")).alias(
        "class_index"
    )
    return indexed_df.select("class_name", index, "train_count", "val_count")


def _transform_images(
    images: DataFrame,
    transform: Callable[..., np.ndarray],
    readout: ImageOutputSpec,
    *arg_cols: str,
) -> DataFrame:
    """Decode each file, apply ``transform`` with the row's ``arg_cols`` values, and extract the output columns."""

    def transform_row(content: bytes, *args: object) -> dict:
        image = pixels.decode(content)
        return (
            {"readable": False}
            if image is None
            else {"readable": True, **readout.read(transform(image, *args))}
        )

    def transform_batch(*columns: list) -> list[dict]:
        return list(map(transform_row, *columns))

    output_schema = f"readable boolean, {readout.fields}"
    return compute_columns(
        repartition_small_scan(images),
        ["file_bytes", *arg_cols],
        transform_batch,
        output_schema,
        BATCH_SIZE,
    )
