"""Tests for image decoding and preprocessing. The corrupt files are synthetic."""

import io
import struct
import zlib

import numpy as np
import pytest

from tallymill.functions import pixels
from tallymill.functions.png import SIGNATURE, decode_png
from tests.brute_force import images
from tests.builders import make_random_pixels, png, make_png_chunk


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize("channels", [1, 2, 3, 4])
@pytest.mark.parametrize("step_bytes", [0, 10**6], ids=["by diagonals", "by rows"])
def test_png_round_trip(monkeypatch, step_bytes, channels, filters, interlaced):
    monkeypatch.setattr("tallymill.functions.png._BYTES_PER_ARRAY_STEP", step_bytes)
    for height, width in [(1, 1), (1, 9), (5, 2), (17, 11)]:
        image = make_random_pixels(channels, height, width, channels)
        expected = (
            image[..., :3] if channels >= 3 else np.repeat(image[..., :1], 3, axis=2)
        )
        assert np.array_equal(decode_png(png(image, filters, interlaced)), expected)


def test_prefers_pillow_when_installed(monkeypatch):
    monkeypatch.setattr(pixels, "_has_pillow", lambda: True)
    monkeypatch.setattr(pixels, "_decode_with_pillow", lambda data: np.zeros((1, 2, 3)))
    assert pixels.decode(png(make_random_pixels(0, 4, 5))).shape == (3, 1, 2)


def test_maps_palette_indices_to_rgb():
    indices = make_random_pixels(0, 4, 5, channels=1) % 3
    palette = np.arange(9, dtype=np.uint8).reshape(3, 3)
    assert np.array_equal(
        decode_png(png(indices, palette=palette.tobytes())), palette[indices[..., 0]]
    )
    assert decode_png(png(indices, palette=palette[:2].tobytes())) is None


def test_detects_truncation_and_corruption_at_every_offset():
    encoded = png(make_random_pixels(0, 3, 4))
    for offset in range(len(encoded)):
        assert decode_png(encoded[:offset]) is None
        assert (
            decode_png(
                encoded[:offset] + bytes([encoded[offset] ^ 1]) + encoded[offset + 1 :]
            )
            is None
        )


@pytest.mark.parametrize(
    ("width", "height", "lines"),
    [
        (2, 2, b"\0ab\0c"),
        (2, 1, b"\0ab\0cd"),
        (2, 1, b"\5ab"),
        (0, 1, b"\0"),
        (2**31 - 1, 2**31 - 1, b"\0ab"),
    ],
    ids=[
        "too few pixels",
        "too many pixels",
        "unknown filter",
        "no width",
        "impossible size",
    ],
)
def test_well_formed_chunks_with_invalid_payload_decode_to_none(width, height, lines):
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    chunks = (
        make_png_chunk(b"IHDR", header)
        + make_png_chunk(b"IDAT", zlib.compress(lines))
        + make_png_chunk(b"IEND", b"")
    )
    assert decode_png(SIGNATURE + chunks) is None


@pytest.mark.parametrize("content", [None, b"", b"<html>", SIGNATURE])
def test_non_image_content_decodes_to_none(content):
    assert pixels.decode(content) is None


def test_decodes_other_formats_with_pillow():
    image = make_random_pixels(3, 4, 6)
    bitmap = io.BytesIO()
    pytest.importorskip("PIL.Image").fromarray(image).save(bitmap, "BMP")
    assert np.array_equal(pixels.decode(bitmap.getvalue()), image.transpose(2, 0, 1))
    assert pixels.decode(bitmap.getvalue()[:-30]) is None


@pytest.mark.parametrize(
    ("height", "width"), [(1, 1), (7, 30), (224, 224), (500, 3), (300, 450)]
)
def test_model_input_matches_reference_when_upscaling_and_downscaling(height, width):
    image = make_random_pixels(1, height, width)
    assert np.allclose(
        pixels.model_input(image.transpose(2, 0, 1)),
        images.normalize_image(image),
        atol=1e-12,
    )


def test_resize_preserves_constant_image_and_commutes_with_flip():
    assert np.allclose(
        pixels.resize(np.full((3, 5, 300), 77, np.uint8), 40, 20),
        np.full((3, 40, 20), 77),
    )
    image = make_random_pixels(2, 9, 13).transpose(2, 0, 1)
    assert np.allclose(
        pixels.resize(pixels.flip_horizontal(image)),
        pixels.flip_horizontal(pixels.resize(image)),
    )
