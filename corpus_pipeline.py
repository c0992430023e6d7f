"""Five-stage pipeline from raw documents to token ids for training. This file is part of ``tallymill.llm``.

Each stage takes the Spark session, the previous stage's output, and the directory containing the labels and
benchmark tables. All stages except the last preserve the input columns. Each result is materialized as Parquet
in the shared scratch directory, so losing an executor recomputes at most one pipeline stage.

Every stage treats null text as empty, processes text without truncation, accepts extra columns with any name or
null values, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size, struct, when

from tallymill.llm import queries
from tallymill.llm.bpe import encode_and_decode
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.secrets import scan_secrets
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.tokenizer_files import tokenizer_path
from tallymill.llm.toxicity import score_toxicity
from tallymill.parallel import repartition_small_scan
from tallymill.scratch import scratch_path
from tallymill.session import build_session
from tallymill.sources import filesystem


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Duplicate rows are all kept or all dropped."""
    scored = score_toxicity(
        _select_inputs_with_document(docs),
        queries.toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )
    return scored.filter(col("predicted") == 0).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate group.

    Documents with no words form one group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Empty texts are kept, and duplicate rows are treated alike."""
    flagged = find_contamination(
        _select_inputs_with_document(docs),
        queries.read_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW,
    )
    return flagged.filter(~col("contaminated")).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and update ``n_chars``. All rows are kept, and those without secrets are unchanged."""
    scanned = scan_secrets(_select_inputs_with_document(docs, "doc_id", "source"))
    n_chars = when(size("secrets") > 0, char_length("redacted_text")).otherwise(
        col("document.n_chars")
    )
    redacted = (
        col("document")
        .withField("text", col("redacted_text"))
        .withField("n_chars", n_chars)
    )
    return scanned.select(redacted.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, packed ``token_ids`` and whether they round-trip to the text."""
    decoded = encode_and_decode(
        repartition_small_scan(docs.select("doc_id", "text")),
        tokenizer_path(queries.BPE_RANKS_FILE),
    )
    round_trip = col("decoded_text") == coalesce("text", lit(""))
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized final result.

    Each stage's scratch table is deleted once the next is written, so a run keeps at most two at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = scratch_path(spark, name)
        result.write.parquet(path)
        if previous_path:
            filesystem.delete(spark, previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs


def _select_inputs_with_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a ``document`` struct, so output columns cannot overwrite it."""
    return repartition_small_scan(docs).select(
        struct("*").alias("document"), "text", *input_cols
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and tokenize a corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="PATH",
        help="a new folder for the token ids, as Parquet",
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)
