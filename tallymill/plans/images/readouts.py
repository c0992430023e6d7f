"""Per-image summary statistics for validating each preprocessing step without storing pixel data."""

import numpy as np

from tallymill.operators.images import ImageOutputSpec

PROBE_ROW, PROBE_COLUMN = 60, 150


def _channel_sums(image: np.ndarray) -> dict:
    red, green, blue = image.sum(axis=(1, 2)).tolist()
    _, height, width = image.shape
    return {
        "height": height,
        "width": width,
        "red_sum": red,
        "green_sum": green,
        "blue_sum": blue,
    }


def _edge_sums(image: np.ndarray) -> dict:
    column_sums = image.sum(axis=(0, 1)).tolist()
    return {
        "pixel_sum": sum(column_sums),
        "first_column_sum": column_sums[0],
        "last_column_sum": column_sums[-1],
    }


def _channel_stats(image: np.ndarray) -> dict:
    _, height, width = image.shape
    channels = [
        {
            "channel_no": channel_index,
            "min_value": channel.min(),
            "max_value": channel.max(),
            "mean_value": channel.mean(),
            "top_left_mean": channel[: height // 2, : width // 2].mean(),
            "probe_value": channel[PROBE_ROW, PROBE_COLUMN],
        }
        for channel_index, channel in enumerate(image)
    ]
    return {"channels": channels}


CHANNEL_SUMS = ImageOutputSpec(
    "height int, width int, red_sum long, green_sum long, blue_sum long", _channel_sums
)

EDGE_SUMS = ImageOutputSpec(
    "pixel_sum long, first_column_sum long, last_column_sum long", _edge_sums
)

CHANNEL_STATS = ImageOutputSpec(
    """channels array<struct<channel_no: int, min_value: double, max_value: double, mean_value: double,
                             top_left_mean: double, probe_value: double>>""",
    _channel_stats,
)
