"""NumPy helpers for the word offsets, word hashes and rolling window hashes of a UTF-8 text.

Unless an operator specifies otherwise, words follow ``bytes.split``: they are delimited by spaces and the
control characters from tab to carriage return.
"""

from collections.abc import Iterable

import numpy as np
import xxhash

# Odd 64-bit multipliers with well-mixed bits, for two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# For ``bytes.translate``: lowercases A-Z and replaces non-alphanumeric ASCII characters with a space.
WORD_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


def hash_terms(terms: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each term that is stable across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)


def run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    codes = np.frombuffer(text, np.uint8)
    return run_bounds((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets at character boundaries to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return starts[np.append(True, gaps)], max_ends[np.append(gaps, True)]


def get_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and only the occurrences after the first."""
    is_duplicated, seen_before = np.zeros((2, len(values)), bool)
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    if len(match_indices):
        is_duplicated[order[match_indices]] = is_duplicated[
            order[match_indices + 1]
        ] = True
        duplicate_indices = np.flatnonzero(is_duplicated)
        seen_before[
            np.delete(
                duplicate_indices,
                np.unique(values[duplicate_indices], return_index=True)[1],
            )
        ] = True
    return is_duplicated, seen_before


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of sliding windows over a sequence of term hashes.

    A window's hash is the difference of two prefix sums, shifted back to position zero, so its cost is
    independent of the window width.
    """

    def __init__(self, terms: np.ndarray, base: int = BASE) -> None:
        self._sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(
            terms * np.full(len(terms), base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(terms), pow(base, -1, 2**64), np.uint64).cumprod()

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every window of ``width`` terms, or an empty array if the sequence is shorter."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._shifts[: len(differences)]
