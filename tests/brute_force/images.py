"""NumPy reference implementations of image preprocessing, feature extraction and full-batch Adam training."""

from functools import cache

import numpy as np

from tallymill.functions.png import decode_png
from tallymill.plans.images.classification import BACKBONE_FILTERS, IMAGE_FILES
from tests.builders import read_rows


@cache
def decoded(data_dir: str) -> dict[str, np.ndarray | None]:
    """Decode every file with an image extension. Uses the library's decoder, which has its own round-trip tests."""
    files = read_rows(data_dir, IMAGE_FILES)
    return {
        path: decode_png(content)
        for path, _, content in files
        if path.lower().endswith((".png", ".jpg"))
    }


def labelled(data_dir: str) -> list[tuple[str, str, str, np.ndarray | None]]:
    paths = [
        path
        for path in decoded(data_dir)
        if path.startswith(("train/", "val/")) and path.count("/") > 1
    ]
    return [(path, *path.split("/")[:2], decoded(data_dir)[path]) for path in paths]


def readable(data_dir: str) -> list[tuple[str, str, str, np.ndarray]]:
    return [image for image in labelled(data_dir) if image[3] is not None]


@cache
def _build_resize_weights(length: int) -> np.ndarray:
    filter_radius = max(1, length / 224)
    rows = [
        [
            max(0, 1 - abs(j + 0.5 - (i + 0.5) * length / 224) / filter_radius)
            for j in range(length)
        ]
        for i in range(224)
    ]
    return np.array([np.divide(row, sum(row)) for row in rows])


def resize_image(pixels: np.ndarray) -> np.ndarray:
    height, width, _ = pixels.shape
    return np.array(
        [
            _build_resize_weights(height)
            @ pixels[..., channel]
            @ _build_resize_weights(width).T
            for channel in range(3)
        ]
    )


def normalize_image(pixels: np.ndarray) -> np.ndarray:
    red, green, blue = resize_image(pixels) / 255
    return np.array(
        [(red - 0.485) / 0.229, (green - 0.456) / 0.224, (blue - 0.406) / 0.225]
    )


@cache
def features(data_dir: str) -> dict[str, dict[int, float]]:
    filter_ids, biases, kernels = map(
        np.array, zip(*sorted(read_rows(data_dir, BACKBONE_FILTERS)), strict=True)
    )
    features_by_path = {}
    for path, pixels in decoded(data_dir).items():
        if pixels is not None:
            image, offsets = normalize_image(pixels), range(0, 224, 16)
            patches = [
                image[:, y : y + 16, x : x + 16].ravel()
                for y in offsets
                for x in offsets
            ]
            activations = [np.maximum(0, biases + kernels @ patch) for patch in patches]
            features_by_path[path] = dict(
                zip(
                    filter_ids.tolist(),
                    np.mean(activations, axis=0).tolist(),
                    strict=True,
                )
            )
    return features_by_path


def load_examples(
    data_dir: str,
) -> tuple[list[str], dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Return the class names and each split's feature matrix (with a trailing bias column) and labels."""
    classes = sorted(
        {name for _, split, name, _ in readable(data_dir) if split == "train"}
    )
    splits = {}
    for target_split in ("train", "val"):
        images = [
            (path, name)
            for path, split, name, _ in readable(data_dir)
            if split == target_split and name in classes
        ]
        inputs = np.array(
            [[*features(data_dir)[path].values(), 1] for path, _ in images]
        )
        splits[target_split] = inputs, np.array(
            [classes.index(name) for _, name in images]
        )
    return classes, splits


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))


def compute_loss_and_accuracy(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    logits = inputs @ weights
    true_class_probs = softmax(logits)[range(len(labels)), labels]
    return float(-np.log(true_class_probs).mean()), float(
        (logits.argmax(axis=1) == labels).mean()
    )


def compute_adam_curves(data_dir: str) -> list[tuple]:
    classes, splits = load_examples(data_dir)
    inputs, labels = splits["train"]
    weights, first_moment, second_moment, rows = (
        np.zeros((inputs.shape[1], len(classes))),
        0,
        0,
        [],
    )
    for epoch in range(1, 26):
        gradient = (
            inputs.T
            @ (softmax(inputs @ weights) - np.eye(len(classes))[labels])
            / len(labels)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.001
            * (first_moment / (1 - 0.9**epoch))
            / ((second_moment / (1 - 0.999**epoch)) ** 0.5 + 1e-8)
        )
        rows += [
            (epoch, phase, len(data[1]), *compute_loss_and_accuracy(weights, *data))
            for phase, data in splits.items()
        ]
    best_epoch = max((row for row in rows if row[1] == "val"), key=lambda row: row[4])[
        0
    ]
    return [(*row, row[0] == best_epoch) for row in rows]
