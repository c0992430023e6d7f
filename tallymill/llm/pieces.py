"""Pre-tokenize text into the pieces that byte-level BPE encodes separately.

Letter and digit classes depend on the Unicode version. The ``regex`` module tracks the latest version while the
tokenizer libraries lag behind, and token ids must match theirs. Characters that ``tokenizers`` does not yet
recognise are therefore masked with a permanently unassigned code point before matching.
"""

import sys
from functools import cache

import numpy as np
import regex
import tokenizers

# Matches contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER_CODE_POINT = 0xFFFF


class RegexSplitter:
    """Splits text into regex matches. Built once and serialized to the tasks so they all split consistently."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._too_new = np.zeros(sys.maxunicode + 1, bool)
        self._too_new[_to_code_points(_find_newly_assigned_characters())] = True

    def split(self, text: str) -> list[str]:
        """Return all matches, from left to right."""
        if not text.isascii():
            code_points = _to_code_points(text)
            if (is_newly_assigned := self._too_new.take(code_points)).any():
                masked = _from_code_points(
                    np.where(is_newly_assigned, _NONCHARACTER_CODE_POINT, code_points)
                )
                return [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]
        return self._pattern.findall(text, concurrent=False)


@cache
def _find_newly_assigned_characters() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in ``tokenizers``."""
    assigned = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", _from_code_points(np.arange(sys.maxunicode + 1))
    )
    return tokenizers.normalizers.Replace(
        tokenizers.Regex(r"\P{Cn}+"), ""
    ).normalize_str(assigned)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
