"""Frozen image backbones for feature extraction.

A backbone is any callable that takes a batch of inputs of shape (3, 224, 224) and returns one feature vector per
input. The batch is a possibly empty iterator, so models that do not benefit from stacking can skip it.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymill.shipping import check_model_size

Backbone = Callable[[Iterable[np.ndarray]], Iterable[np.ndarray]]

PATCH_SIZE = 16


@dataclass(frozen=True, eq=False)
class PatchFilters:
    """A convolution over non-overlapping patches with ReLU and global average pooling: one feature per filter."""

    filter_ids: tuple[int, ...]
    kernels: np.ndarray
    biases: np.ndarray

    @classmethod
    def from_table(cls, filters: DataFrame) -> "PatchFilters":
        """Load rows of ``filter_id``, ``bias`` and a ``kernel`` flattened in (channel, row, column) order."""
        check_model_size(
            filters.sparkSession,
            "the patch filters",
            filters.count() * 8 * (3 * PATCH_SIZE**2 + 2),
        )
        ids, biases, kernels = (
            filters.select("filter_id", "bias", "kernel")
            .toArrow()
            .sort_by("filter_id")
            .columns
        )
        weights = np.array(kernels.combine_chunks().flatten(), float).reshape(
            len(ids), 3 * PATCH_SIZE**2
        )
        return cls(tuple(ids.to_pylist()), weights, np.array(biases, float))

    def __call__(self, images: Iterable[np.ndarray]) -> Iterable[np.ndarray]:
        return map(self._features, images)

    def _features(self, image: np.ndarray) -> np.ndarray:
        _, height, width = image.shape
        grid = image.reshape(
            3, height // PATCH_SIZE, PATCH_SIZE, width // PATCH_SIZE, PATCH_SIZE
        )
        patches = grid.transpose(1, 3, 0, 2, 4).reshape(-1, 3 * PATCH_SIZE**2)
        return np.maximum(0, patches @ self.kernels.T + self.biases).mean(axis=0)


@dataclass(frozen=True)
class OnnxNetwork:
    """A pretrained network in ONNX format, such as a ResNet without its final layer.

    Its first input takes floats of shape (batch, 3, 224, 224), and its first output contains the features.
    Executors need ``onnxruntime``. The model is loaded once per task.
    """

    model: bytes

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "OnnxNetwork":
        """Load a self-contained model file."""
        file_df = spark.read.format("binaryFile").load(path)
        check_model_size(
            spark, f"the network {path}", file_df.select("length").first().length
        )
        return cls(bytes(file_df.first().content))

    def __call__(self, images: Iterable[np.ndarray]) -> Iterable[np.ndarray]:
        batch = np.array([image.astype(np.float32) for image in images])
        if not len(batch):
            return []
        return self._session.run(None, {self._session.get_inputs()[0].name: batch})[
            0
        ].reshape(len(batch), -1)

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )
