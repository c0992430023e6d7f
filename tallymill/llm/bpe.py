"""Byte-level BPE encoding and decoding for DataFrames, using a vocabulary file of base64 tokens and ranks.

Both run in a single pass without a shuffle. Token ids are an integer array or, when packed, a binary value of
little-endian unsigned 32-bit integers that a training data loader can memory-map directly.
"""

import base64
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from tallymill.functions.names import column
from tallymill.llm.pieces import SPLIT_PATTERN, RegexSplitter
from tallymill.llm.rows import add_computed_columns, text_bytes
from tallymill.llm.tokenizer_files import read_tokenizer
from tallymill.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from tallymill.shipping import broadcast_model

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_TOKENS_PER_CHUNK = 4096


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Each match of ``pattern`` is encoded separately, without special tokens.

    A piece found in the vocabulary becomes one token. Otherwise, pairs merge by rank, leftmost first on ties.
    Null or empty text yields no tokens. Long texts and pieces are encoded in linear time without truncation.
    Duplicate rows are preserved, empty input gives an empty result, and existing output columns are overwritten.
    """
    splitter = RegexSplitter(pattern)
    get_encoder = broadcast_model(
        docs.sparkSession,
        read_ranks(docs.sparkSession, ranks_path),
        partial(TextEncoder, splitter),
    )

    def encode(content: bytes) -> tuple:
        ids = get_encoder().encode(content)
        return ids if packed else np.frombuffer(ids, "<i4"), len(ids) // 4

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_computed_columns(docs, [text_bytes(text_col)], encode, output_schema)


def decode_tokens(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text`` by decoding an array or packed binary column of token ids.

    Null and empty lists decode to an empty string, and long lists are not truncated. Null or unknown ids and
    invalid UTF-8 become U+FFFD. An incomplete trailing id in a packed value is ignored. Duplicate rows are
    preserved, empty input gives an empty result, and an existing ``decoded_text`` column is overwritten.
    """
    get_decoder = broadcast_model(
        df.sparkSession, read_ranks(df.sparkSession, ranks_path), TokenDecoder
    )
    packed = isinstance(df.select(column(token_ids_col)).schema[0].dataType, BinaryType)

    def decode(value: bytes | list | None) -> tuple:
        ids = (
            _unpack(value or b"")
            if packed
            else [-1 if token_id is None else token_id for token_id in value or ()]
        )
        return (get_decoder().decode(ids),)

    return add_computed_columns(
        df, [column(token_ids_col)], decode, "decoded_text string"
    )


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add the output columns of :func:`encode_texts` (packed) and :func:`decode_tokens` in a single Python pass."""
    splitter = RegexSplitter(pattern)
    ranks = read_ranks(docs.sparkSession, ranks_path)
    get_codec = broadcast_model(
        docs.sparkSession,
        ranks,
        lambda ranks: (TextEncoder(splitter, ranks), TokenDecoder(ranks)),
    )

    def round_trip(content: bytes) -> tuple:
        encoder, decoder = get_codec()
        ids = encoder.encode(content)
        return ids, len(ids) // 4, decoder.decode(_unpack(ids))

    return add_computed_columns(
        docs,
        [text_bytes(text_col)],
        round_trip,
        "token_ids binary, n_tokens long, decoded_text string",
    )


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping. Ranks are also token ids, and all 256 single-byte tokens must be present."""
    lines = (
        line.split()
        for line in read_tokenizer(spark, path).splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


class TokenDecoder:
    """Incremental decoder from token ids to text."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, "\ufffd".encode()) for rank in range(self._unknown + 1)]
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any incomplete UTF-8 sequence."""
        utf8_decoder = IncrementalUtf8Decoder()
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), self._unknown)
            yield utf8_decoder.feed(self._tokens.take(ids).buffers()[2].to_pybytes())
        yield utf8_decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a sequence of token ids into a single string."""
        starts = range(0, len(ids), _TOKENS_PER_CHUNK)
        return "".join(
            self.stream(ids[start : start + _TOKENS_PER_CHUNK] for start in starts)
        )


class TextEncoder(dict):
    """Mapping from text pieces to packed token ids that caches results for recent short pieces."""

    def __init__(self, splitter: RegexSplitter, ranks: Mapping[bytes, int]) -> None:
        self._splitter = splitter
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return b"".join(
            map(self.__getitem__, self._splitter.split(text.decode(errors="replace")))
        )

    def __missing__(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        rank = self._ranks.get(piece_bytes)
        ids = (
            self._transducer.encode(piece_bytes)
            if rank is None
            else struct.pack("<I", rank)
        )
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece_bytes) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _unpack(packed_ids: bytes) -> np.ndarray:
    return np.frombuffer(packed_ids, "<u4", len(packed_ids) // 4)
