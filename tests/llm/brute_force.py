"""Brute-force, single-machine reference implementations of the corpus queries."""

import base64
import hashlib
import re
import struct
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import sentencepiece
import tiktoken
import xxhash

from tallymill.llm.tokenizer_files import tokenizer_path

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def compute_contamination(
    docs: list[tuple], benchmark_items: list[tuple], width: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    rows = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                bool(hit_positions),
            )
        )
    return rows


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def find_near_duplicates(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = cluster_by_hamming_distance([value for _, value in fingerprints], 4)
    min_doc_id_by_root = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def find_repeated_passages(docs: list[tuple], width: int = 35) -> list[tuple]:
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in windows(split_words(text), width)
    )
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        removed_positions = _find_covered_positions(words, width, ngram_counts)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), sha256(kept_text)))
    return rows


def token_counts(docs: list[tuple]) -> list[tuple]:
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in docs
    ]
    return [(*row, row[-1] > 4096) for row in counts]


def compute_repetition_metrics(docs: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        word_chars = sum(map(len, words))
        line_counts = Counter(
            line for line in (text or "").split("\n") if split_words(line)
        )
        dup_line_chars = sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        )
        n_repeat_words = len(
            _find_covered_positions(words, 8, Counter(windows(words, 8)))
        )
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        passes_filters = not base_failed and 5 * dup_line_chars <= word_chars
        passes_filters = passes_filters and all(
            100 * count_repeated_ngram_chars(words, n) <= (20 - n) * word_chars
            for n in range(5, 11)
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        rows.append(
            (
                doc_id,
                len(words),
                word_chars,
                n_symbols,
                line_counts.total() - len(line_counts),
                n_repeat_words,
                base_failed,
                passes_filters,
            )
        )
    return rows


def count_repeated_ngram_chars(words: list[str], width: int) -> int:
    seen, covered_positions = set(), set()
    for start, ngram in enumerate(windows(words, width)):
        if ngram in seen:
            covered_positions.update(range(start, start + width))
        seen.add(ngram)
    return sum(len(words[position]) for position in covered_positions)


@cache
def byte_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    lines = Path(tokenizer_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_bpe_encoding(
    ranks: dict[bytes, int], pattern: str = PRETOKENIZER_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def compute_token_round_trip(docs: list[tuple]) -> list[tuple]:
    encoding = build_bpe_encoding(byte_ranks())
    rows = []
    for doc_id, text in docs:
        token_ids = encoding.encode_ordinary(text or "")
        rows.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(text or ""),
            )
        )
    return rows


def find_base_secrets(docs: list[tuple]) -> list[tuple]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = []
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rule_index, f"{secret_type}:{match.start()}:{match.end()}")
            for rule_index, (secret_type, pattern, group, min_length) in enumerate(
                rules
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in spans)
        rows.append(
            (
                doc_id,
                counts[0],
                counts[1],
                counts[2],
                sha256(",".join(span for *_, span in spans)),
            )
        )
    return rows


def _find_covered_positions(
    words: list[str], width: int, ngram_counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(windows(words, width))
        if ngram_counts[ngram] > 1
    )
    return {start + offset for start in starts for offset in range(width)}
