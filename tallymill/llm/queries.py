"""Queries that run each corpus operator on a full table with its production settings.

Every query takes ``(spark, data_dir)`` and returns counts and digests that can be used to compare two runs over a
corpus. Call the operators directly to get the texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallymill.llm.bpe import encode_and_decode
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.extraction import extract_main_text
from tallymill.llm.quality import fit_quality, score_quality
from tallymill.llm.repetition import apply_repetition_rules
from tallymill.llm.secrets import BASE_DETECTORS, VERDICTS, scan_secrets
from tallymill.llm.simhash import group_near_duplicates
from tallymill.llm.substrings import remove_repeated_passages
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.tokenizer_files import tokenizer_path
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallymill.parallel import repartition_small_scan

BENCHMARK_WINDOW = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WINDOW = 35
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# (modulus, remainder): a document is held out of training when crc32(doc_id) % modulus == remainder.
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        BENCHMARK_WINDOW,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on 75% of the labels."""
    held_out = _is_held_out(*QUALITY_HOLD_OUT)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality(read_table(spark, data_dir, "documents"), train_labels)
    scored = score_quality(_read_documents(spark, data_dir), model, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on 80% of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_HOLD_OUT)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scored = score_toxicity(
        _read_documents(spark, data_dir),
        toxicity_model(spark, data_dir),
        TOXICITY_THRESHOLD,
    )
    return scored.select(
        "doc_id",
        _is_held_out(*TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        "predicted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), PASSAGE_WINDOW
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
        cache_path,
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_repetition_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    decoded = encode_and_decode(
        _read_documents(spark, data_dir), tokenizer_path(BPE_RANKS_FILE)
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict (live, example or placeholder).

    Each source is treated as an owner, and each of its documents as a repository.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("secrets", lambda secret: secret["verdict"] == verdict)

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_by_verdict(verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in VERDICTS
        ),
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
