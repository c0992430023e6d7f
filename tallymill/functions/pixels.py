"""NumPy image preprocessing. Each image is an RGB array of shape (3, height, width)."""

import io
import sys
from collections.abc import Sequence
from importlib.util import find_spec

import numpy as np

from tallymill.functions.png import decode_png

# Input size and per-channel statistics (on a 0-1 scale) expected by common pretrained models.
MODEL_INPUT_SIZE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)


def decode(data: bytes | None) -> np.ndarray | None:
    """Decode image bytes, returning ``None`` if unreadable. Without Pillow, only 8-bit PNG is supported."""
    pixels = (
        (_decode_with_pillow if _has_pillow() else decode_png)(data) if data else None
    )
    return None if pixels is None else pixels.transpose(2, 0, 1)


def _has_pillow() -> bool:
    """Check for Pillow at task runtime, since executors may have different packages from the driver."""
    return "PIL" in sys.modules or find_spec("PIL") is not None


def _decode_with_pillow(data: bytes) -> np.ndarray | None:
    from PIL import Image

    try:
        Image.open(io.BytesIO(data)).verify()
        return np.asarray(Image.open(io.BytesIO(data)).convert("RGB"))
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError):
        return None


def flip_horizontal(image: np.ndarray) -> np.ndarray:
    """Flip the image horizontally."""
    return image[..., ::-1]


def resize(
    image: np.ndarray, height: int = MODEL_INPUT_SIZE, width: int = MODEL_INPUT_SIZE
) -> np.ndarray:
    """Resize with bilinear interpolation, ignoring the aspect ratio. Values are not rounded."""
    return _bilinear_weights(image.shape[1], height) @ (
        image @ _bilinear_weights(image.shape[2], width).T
    )


def _bilinear_weights(source: int, target: int) -> np.ndarray:
    """Compute triangle filter weights per target pixel, widened when downsampling to cover every source pixel."""
    scale = source / target
    distances = np.abs(np.arange(0.5, source) - np.arange(0.5, target)[:, None] * scale)
    weights = np.maximum(0, 1 - distances / max(1, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def normalize(
    image: np.ndarray,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
) -> np.ndarray:
    """Convert 0-255 pixel values to per-channel z-scores."""
    return (image / 255 - np.reshape(means, (3, 1, 1))) / np.reshape(stds, (3, 1, 1))


def model_input(image: np.ndarray) -> np.ndarray:
    """Resize and normalize an image. Resizing takes weighted means, so the order does not affect the result."""
    is_small = image[0].size < MODEL_INPUT_SIZE**2
    return resize(normalize(image)) if is_small else normalize(resize(image))
