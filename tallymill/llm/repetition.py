"""Repetition-based quality rules that limit the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tallymill.llm.rows import add_computed_columns, text_bytes
from tallymill.llm.words import (
    RollingHash,
    code_point_offsets,
    get_duplicate_masks,
    hash_terms,
    merge_intervals,
    word_bounds,
)

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, dup_line_chars long,
    n_repeat_words long, dup_ngram_chars map<int, long>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. The first three define the base rule; the rest are maximum fractions of word characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_dup_line_share: float = 0.20
    max_dup_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None, text: str = "text"
) -> DataFrame:
    """Compute repetition metrics for each text and evaluate the rules, in one pass without a shuffle.

    Adds the following columns, where character counts are code points within words:

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_lines`` (non-blank lines);
    - ``n_dup_lines`` and ``dup_line_chars``, for lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any ``repeat_window``-word window that occurs at least twice;
    - ``dup_ngram_chars``: for each n, the characters in n-grams that duplicate an earlier one, each counted once;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: the text passes the base rule and all coverage limits. Limits are inclusive.

    Null and empty texts get zero for every metric and fail. Long texts are not truncated, and duplicate rows are
    evaluated independently. Empty input gives empty output. Existing columns with these names are overwritten.
    """
    rules = rules or RepetitionRules()
    window_size = rules.repeat_window
    ngram_sizes = sorted(rules.max_dup_ngram_shares)
    if min([window_size, *ngram_sizes]) < 1:
        raise ValueError("windows and n-grams need at least one word")
    with_metrics = add_computed_columns(
        docs,
        [text_bytes(text)],
        lambda content: _compute_repetition_metrics(content, window_size, ngram_sizes),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    word_chars = col("word_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (
        col("dup_line_chars") / greatest(word_chars, lit(1)) <= rules.max_dup_line_share
    )
    for ngram_size, limit in rules.max_dup_ngram_shares.items():
        passes_rules &= (
            col("dup_ngram_chars")[ngram_size] / greatest(word_chars, lit(1)) <= limit
        )
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_repetition_metrics(
    text: bytes, window_size: int, ngram_sizes: list[int]
) -> tuple:
    word_starts, word_ends = code_point_offsets(text, np.array(word_bounds(text)))
    char_prefix_sums = np.append(0, np.cumsum(word_ends - word_starts))
    rolling_hash = RollingHash(hash_terms(text.split()))
    n_repeat_words = 0
    dup_ngram_chars = dict.fromkeys(ngram_sizes, 0)
    for ngram_size in sorted({window_size, *ngram_sizes}):
        is_repeated, is_later_occurrence = get_duplicate_masks(
            rolling_hash.windows(ngram_size)
        )
        if not is_later_occurrence.any():
            # If no n-gram of this size repeats, no longer one can.
            break
        if ngram_size == window_size:
            starts, ends = _get_covered_intervals(is_repeated, ngram_size)
            n_repeat_words = int((ends - starts).sum())
        if ngram_size in dup_ngram_chars:
            starts, ends = _get_covered_intervals(is_later_occurrence, ngram_size)
            dup_ngram_chars[ngram_size] = int(
                (char_prefix_sums[ends] - char_prefix_sums[starts]).sum()
            )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(word_starts),
        int(char_prefix_sums[-1]),
        n_symbols,
        *_compute_line_metrics(text),
        n_repeat_words,
        dup_ngram_chars,
    )


def _get_covered_intervals(
    window_mask: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(window_mask)
    return merge_intervals(starts, starts + window_size)


def _compute_line_metrics(text: bytes) -> tuple[int, int, int]:
    seen, duplicates = set(), []
    for line in filter(bytes.strip, text.split(b"\n")):
        if line in seen:
            duplicates.append(line)
        seen.add(line)
    dup_word_bytes = b"".join(b" ".join(duplicates).split())
    return (
        len(seen) + len(duplicates),
        len(duplicates),
        len(dup_word_bytes.decode(errors="replace")),
    )
