"""Detect credentials in text and distinguish them from examples by the number of owners that share a value.

A value shared by many unrelated owners was copied from documentation or a test suite. A random-looking value with
a single owner is probably live. Only hashes of the values are aggregated, and only documents with a candidate
match are materialized or shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallymill.functions.names import column
from tallymill.llm.rows import add_computed_columns, text_bytes, unused_name
from tallymill.llm.words import merge_intervals
from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize


class Detector(NamedTuple):
    """A regex detector. A match is a candidate if capture group ``value_group`` has at least ``min_length`` characters.

    Where ``pattern`` does not match, a match of ``skip`` is consumed and ignored. This avoids rescanning a long
    token from every possible start position within it.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    skip: str = ""


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Published credential formats and more generic patterns. Matches are reported only when classified as live.
EXTENDED_DETECTORS = (
    Detector(
        "provider",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_)[\w-]{20,}",
    ),
    Detector(
        "web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", skip=r"\beyJ[\w-]*"
    ),
    Detector(
        "private_key",
        r"-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}([A-Za-z0-9+/=\r\n]+)(?:-{5}END [A-Z ]*-{5})?",
        1,
        64,
    ),
    Detector("url_password", r"://[\w.%-]+:([\w.%!$&*+=~-]{6,})@", 1),
    Detector("bearer", r"\bBearer +([\w.~+/=-]{20,})", 1),
)

VERDICTS = LIVE, EXAMPLE, PLACEHOLDER = "live", "example", "placeholder"

_DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|your[_-]|xxxx"
)
_MIN_ENTROPY_BITS = 2.5

_SPAN_FIELDS = (
    "kind: string, start: long, end: long, value_start: long, value_end: long"
)
_CANDIDATES_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, rank: int, value_hash: binary, plausible: boolean>>"
)
_SECRETS_TYPE = f"array<struct<{_SPAN_FIELDS}, verdict: string, n_owners: long, n_repositories: long>>"
_SECRET_FIELD_NAMES = (
    "kind",
    "start",
    "end",
    "value_start",
    "value_end",
    "verdict",
    "n_owners",
    "n_repositories",
)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    text: str = "text",
    example_owners: int = 3,
    example_repositories: int = 5,
    redact: Sequence[str] = VERDICTS,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text``, where values whose verdict is in ``redact`` are replaced by ``marker``.

    Each secret has a ``kind``, code point offsets for the full match (``start``, ``end``) and the value
    (``value_start``, ``value_end``), the value's ``n_owners`` and ``n_repositories`` across ``docs``, and a
    ``verdict``: example if both counts reach their thresholds, otherwise live if the value looks random, otherwise
    placeholder. Matches of each kind are leftmost and non-overlapping. Secrets are sorted by start offset, then by
    detector order.

    Null and empty texts have no secrets and are returned unchanged; long texts are scanned in full. All null owners
    count as one owner, and an owner's null repositories as one repository. Duplicate rows each get a result but do
    not increase the counts. Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    prefilter_col, row_id_col, candidates_col, result_col = map(
        unused_name, ("suspect", "row", "candidates", "found")
    )
    flagged = docs.withColumn(prefilter_col, _may_contain_secret(text_bytes(text)))
    with_candidates = add_computed_columns(
        flagged.filter(prefilter_col),
        [text_bytes(text)],
        _find_candidates,
        f"{candidates_col} {_CANDIDATES_TYPE}",
    )
    candidate_docs = materialize(
        with_candidates.drop(prefilter_col).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )

    ownership_cols = [
        column(owner).alias("owner"),
        column(repository).alias("repository"),
    ]
    occurrences = candidate_docs.select(
        row_id_col, *ownership_cols, inline(candidates_col)
    )
    classified = salted_lookup_join(
        occurrences,
        materialize(_count_owners_and_repositories(occurrences)),
        "value_hash",
        "n_occurrences",
        col(row_id_col),
    )
    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    classified = classified.withColumn(
        "verdict",
        when(is_example, EXAMPLE).when(col("plausible"), LIVE).otherwise(PLACEHOLDER),
    )
    reported = classified.filter(
        (col("rank") < len(BASE_DETECTORS)) | (col("verdict") == LIVE)
    )
    sorted_secrets = sort_array(
        collect_list(
            struct("start", "rank", struct(*_SECRET_FIELD_NAMES).alias("secret"))
        )
    )
    secrets_by_row = reported.groupBy(row_id_col).agg(
        sorted_secrets["secret"].alias(result_col)
    )

    def redact_text(content: bytes, secrets: list[dict] | None) -> tuple:
        return (
            _redact_secrets(
                content,
                [secret for secret in secrets or () if secret["verdict"] in redact],
                marker,
            ),
        )

    empty_secrets = array().cast(_SECRETS_TYPE)
    joined = candidate_docs.join(secrets_by_row, row_id_col, "left")
    redacted = add_computed_columns(
        joined, [text_bytes(text), col(result_col)], redact_text, "redacted_text string"
    )
    candidate_results = (
        redacted.drop("secrets")
        .withColumn("secrets", coalesce(result_col, empty_secrets))
        .drop(row_id_col, candidates_col, result_col)
    )
    unmatched_docs = flagged.filter(~col(prefilter_col)).withColumn(
        result_col, column(text).cast("string")
    )
    unmatched_results = unmatched_docs.drop(
        prefilter_col, "redacted_text", "secrets"
    ).withColumn("secrets", empty_secrets)
    return candidate_results.union(unmatched_results)


def _may_contain_secret(content: Column) -> Column:
    """Check whether any detector pattern matches. A single combined regex cheaply filters out most texts."""
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in _DETECTORS)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pc.match_substring_regex(batch, combined_pattern)

    return arrow_udf(match_batches, "boolean")(content)


def _find_candidates(content: bytes) -> tuple:
    text = content.decode(errors="replace")
    candidates = []
    for rank, (kind, pattern, value_group, min_length, skip) in enumerate(_DETECTORS):
        for match in re.finditer(
            f"{pattern}|(?P<skip>{skip})" if skip else pattern, text, re.ASCII
        ):
            value = match[value_group]
            if match.lastgroup != "skip" and len(value) >= min_length:
                value_hash = hashlib.sha256("".join(value.split()).encode()).digest()
                candidates.append(
                    (
                        kind,
                        *match.span(),
                        *match.span(value_group),
                        rank,
                        value_hash,
                        _looks_random(value),
                    )
                )
    return (candidates,)


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not re.search(_PLACEHOLDER_PATTERN, value)


def _count_owners_and_repositories(occurrences: DataFrame) -> DataFrame:
    """Aggregate counts in stages (repository, owner, then value) to avoid skew from common values."""
    repository_counts = occurrences.groupBy("value_hash", "owner", "repository").count()
    owner_counts = repository_counts.groupBy("value_hash", "owner").agg(
        F.sum("count").alias("count"), F.count("*").alias("held")
    )
    return owner_counts.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"),
        F.sum("held").alias("n_repositories"),
        F.sum("count").alias("n_occurrences"),
    )


def _redact_secrets(content: bytes, secrets: list[dict], marker: str) -> str:
    text = content.decode(errors="replace")
    bounds = (
        np.array([secret[field] for secret in secrets], int)
        for field in ("value_start", "value_end")
    )
    starts, ends = merge_intervals(*bounds)
    return marker.join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
