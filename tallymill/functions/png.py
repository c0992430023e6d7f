"""Decode raw pixel values from 8-bit PNGs on executors without Pillow.

Spark's image data source only reads files, not binary columns.
"""

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# One vectorized step costs as much as looping over this many bytes, so the scalar loop is faster for tiny images.
_BYTES_PER_ARRAY_STEP = 80

_PALETTE = 3
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, _PALETTE: 1, 4: 2, 6: 4}
# Passes for each interlace method, as (first row, first column, row step, column step).
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def decode_png(data: bytes) -> np.ndarray | None:
    """Return an RGB array of shape (height, width, 3), or ``None`` if ``data`` is not a complete, valid 8-bit PNG.

    Greyscale is copied to all three channels and alpha is dropped.
    """
    try:
        return _decode(_read_chunks(data))
    except (ValueError, LookupError, struct.error, zlib.error):
        return None


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    if not data.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    chunks = defaultdict(bytearray)
    offset = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", data, end) != (zlib.crc32(data[offset + 4 : end]),):
            raise ValueError("damaged chunk")
        chunks[chunk_type] += data[offset + 8 : end]
        offset = end + 4
    return chunks


def _decode(chunks: dict[bytes, bytearray]) -> np.ndarray:
    width, height, bit_depth, colour_type, *methods, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    stream = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
    if (
        bit_depth != 8
        or any(methods)
        or not 0 < height * width * channels < stream.size
    ):
        raise ValueError("unsupported or impossible header")

    pixels = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, column_step in _INTERLACE_PASSES[interlace]:
        subimage = pixels[top::row_step, left::column_step]
        if subimage.size:
            scanlines, stream = np.split(stream, [subimage.size + len(subimage)])
            subimage[:] = _unfilter(
                scanlines.reshape(len(subimage), subimage[0].size + 1), channels
            ).reshape(subimage.shape)
    if stream.size:
        raise ValueError("more pixels than the header announces")
    if colour_type == _PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return pixels[..., :3] if channels >= 3 else pixels[..., [0, 0, 0]]


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse PNG filtering. Each scanline is a filter type byte, then deltas to add to its predictions, modulo 256."""
    rows = scanlines[:, 1:].copy()
    if scanlines[:, 0].max() > 4:
        raise ValueError("unknown predictor")
    n_diagonals = len(rows) + rows.shape[1] // channels
    if (
        np.count_nonzero(scanlines[:, 0] > 2) * rows.shape[1]
        > _BYTES_PER_ARRAY_STEP * n_diagonals
    ):
        return _unfilter_by_diagonals(
            scanlines[:, 0], rows.reshape(len(rows), -1, channels)
        )
    for row_index in np.flatnonzero(scanlines[:, 0]):
        row = rows[row_index]
        prev_row = rows[row_index - 1] if row_index else np.zeros_like(rows[0])
        filter_type = scanlines[row_index, 0]
        if filter_type == 1:
            row[:] = row.reshape(-1, channels).cumsum(axis=0, dtype=np.uint8).ravel()
        elif filter_type == 2:
            row += prev_row
        else:
            predict = {3: _average, 4: _paeth}[filter_type]
            decoded = [0] * channels
            prev_values = prev_row.tolist()
            for index, (delta, up, up_left) in enumerate(
                zip(row.tolist(), prev_values, decoded + prev_values, strict=False)
            ):
                decoded.append((delta + predict(decoded[index], up, up_left)) & 255)
            row[:] = decoded[channels:]
    return rows


def _unfilter_by_diagonals(filter_types: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Unfilter each anti-diagonal in one vectorized step, since it depends only on the previous two."""
    height, width, channels = deltas.shape
    padded = np.pad(deltas.astype(np.int16), ((1, 0), (1, 0), (0, 0)))
    flat = padded.reshape(-1, channels)
    for diagonal in range(2, height + width + 1):
        top = max(1, diagonal - width)
        bottom = min(height, diagonal - 1)
        start, stop = top * width + diagonal, bottom * width + diagonal + 1
        current, left, up, up_left = (
            flat[start - offset : stop - offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current[:] = (
            current
            + filter_types[top - 1 : bottom, None].choose(
                [0, left, up, (left + up) >> 1, paeth]
            )
            & 255
        )
    return padded[1:, 1:].astype(np.uint8)


def _average(left: int, up: int, _up_left: int) -> int:
    return (left + up) // 2


def _paeth(left: int, up: int, up_left: int) -> int:
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    if dist_left <= dist_up and dist_left <= dist_up_left:
        return left
    return up if dist_up <= dist_up_left else up_left
