"""Tests for corpus queries against brute-force references or held-out labels, on sample, edge-case and empty data."""

import html
import re
import zlib

import pytest

from tallymill.llm import queries
from tests.helpers import get_physical_plan

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: SCORES_SCHEMA,
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.repetition_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,"
        "n_live:bigint,n_example:bigint,n_placeholder:bigint"
    ),
}


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (queries.benchmark_contamination, 1),
        (queries.repetition_verdicts, 1),
        (queries.token_round_trip, 1),
    ],
)
def test_row_wise_queries_prune_columns_and_avoid_hash_shuffle(
    spark, sample_dir, query, python_steps
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == python_steps
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "hashpartitioning" not in plan
