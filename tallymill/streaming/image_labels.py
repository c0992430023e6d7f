"""Streaming job that classifies incoming images."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.backbones import Backbone
from tallymill.operators.classifier import SoftmaxHead
from tallymill.plans.images.classification import label_images
from tallymill.sources.stored_table import Properties
from tallymill.streaming.job import MicroBatchJob

_SCHEMA = (
    "file_path string, readable boolean, predicted_class string, confidence double"
)


class ImageLabelStream(MicroBatchJob):
    """Appends one row per image file. A batch is only repartitioned if it would otherwise leave cores idle."""

    def __init__(
        self, spark: SparkSession, out_dir: str, backbone: Backbone, head: SoftmaxHead
    ) -> None:
        super().__init__(spark, out_dir, _SCHEMA)
        self.backbone = backbone
        self.head = head

    def commit(
        self, batch_df: DataFrame, batch_id: int, properties: Properties
    ) -> None:
        self.table.change(
            add=label_images(batch_df, self.backbone, self.head), properties=properties
        )
