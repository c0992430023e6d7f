"""Build test inputs without Spark: Parquet tables, PNG files and a minimal ONNX model."""

import os
import struct
import zlib
from collections.abc import Iterable, Sequence
from itertools import count, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.parquet import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

# Adam7 pass number for each pixel in an 8x8 block of an interlaced PNG.
_INTERLACE_PASSES = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]

_mtime_counter = count(1_700_000_000)


def write_rows(path: Path | str, table: Table, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of ``table``. Increasing mtimes make files arrive in write order."""
    columns = [column_ddl.split() for column_ddl in table.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    mtime = next(_mtime_counter)
    os.utime(path, (mtime, mtime))


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    """Read ``table`` from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values()) for row in pq.read_table(table.path(data_dir)).to_pylist()
    ]


def write_files(root: Path, files: Iterable[tuple[str, bytes]]) -> str:
    """Write the files under ``root`` and return its path."""
    for name, content in files:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    pixels: np.ndarray,
    filters: Sequence[int] = (0,),
    interlaced: bool = False,
    palette: bytes = b"",
) -> bytes:
    """Encode a (height, width, channels) array as a PNG with two IDAT chunks, cycling through the row filters."""
    height, width, channels = pixels.shape
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    scanlines, filter_types = b"", cycle(filters)
    for pass_no in "1234567" if interlaced else "1":
        prev_row = None
        for y in range(height):
            xs = [
                x
                for x in range(width)
                if not interlaced or _INTERLACE_PASSES[y % 8][x % 8] == pass_no
            ]
            if row := pixels[y, xs].ravel().tolist():
                scanlines += _apply_png_filter(
                    next(filter_types), row, prev_row or [0] * len(row), channels
                )
                prev_row = row
    data = zlib.compress(scanlines)
    chunks = [
        make_png_chunk(
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlaced),
        ),
        (
            make_png_chunk(b"PLTE", palette)
            if palette
            else make_png_chunk(b"gAMA", struct.pack(">I", 45455))
        ),
        make_png_chunk(b"IDAT", data[:5]),
        make_png_chunk(b"IDAT", data[5:]),
        make_png_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def make_random_pixels(
    seed: int, height: int, width: int, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def build_channel_mean_model() -> bytes:
    """Build an ONNX model that averages each channel, encoding the protobuf fields by hand."""

    def field(number: int, value: int | bytes) -> bytes:
        return (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )

    float_tensor_type = field(2, field(1, field(1, 1)))
    node = field(1, b"images") + field(2, b"means") + field(4, b"GlobalAveragePool")
    graph_io = field(11, field(1, b"images") + float_tensor_type) + field(
        12, field(1, b"means") + float_tensor_type
    )
    ir_version = field(1, 8)
    opset = field(8, field(2, 13))
    return ir_version + field(7, field(1, node) + field(2, b"pool") + graph_io) + opset


def _apply_png_filter(
    filter_type: int, row: list[int], prev_row: list[int], channels: int
) -> bytes:
    scanline = [filter_type]
    for index, value in enumerate(row):
        left, upper_left = (
            (row[index - channels], prev_row[index - channels])
            if index >= channels
            else (0, 0)
        )
        up = prev_row[index]
        distances = [
            abs(left + up - upper_left - neighbour)
            for neighbour in (left, up, upper_left)
        ]
        paeth_predictor = (left, up, upper_left)[distances.index(min(distances))]
        scanline.append(
            (value - (0, left, up, (left + up) // 2, paeth_predictor, 0)[filter_type])
            % 256
        )
    return bytes(scanline)
