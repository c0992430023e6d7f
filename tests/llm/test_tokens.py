"""Tests for the BPE merge transducer, streaming decoding and the token count cache."""

import sys
from itertools import batched

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower

from tallymill.llm.bpe import TokenDecoder, decode_tokens, encode_texts
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.tokenizer_files import tokenizer_path
from tallymill.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import build_bpe_encoding, byte_ranks

DOCS_SCHEMA = "doc_id long, text string"


def unpack_token_ids(packed: bytes) -> list[int]:
    return memoryview(packed).cast("I").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=60),
)
def test_transducer_matches_tiktoken_for_any_vocabulary(merged_tokens, piece):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    # Append "." so the whole piece never matches a single token, which would skip the BPE merges.
    expected = build_bpe_encoding(ranks, ".+").encode_ordinary(piece + ".")
    for max_transitions in (3, 10_000):
        assert (
            unpack_token_ids(
                MergeTransducer(ranks, max_transitions).encode(piece.encode() + b".")
            )
            == expected
        )


def test_lookahead_does_not_grow_with_the_input():
    transducer = MergeTransducer(byte_ranks())
    for unit in (b"a", b"ha", b" ", b"-", "я".encode()):
        transducer.encode(unit * 20_000)
    assert transducer.lookahead <= 2 * max(map(len, byte_ranks()))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_buffers_only_incomplete_characters():
    token_ids = [[byte_ranks()[bytes([byte])]] for byte in "a🙂é".encode()]
    assert list(TokenDecoder(byte_ranks()).stream([[], *token_ids])) == [
        "",
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
        "",
    ]


def test_token_id_arrays_round_trip_with_alternate_vocabulary(table):
    vocab_name = "byte_bpe_50k.tiktoken"
    texts = ["Hello  world's\n\n end ", "日本語 🙂", "", None]
    encoded_df = encode_texts(
        table(DOCS_SCHEMA, enumerate(texts)), tokenizer_path(vocab_name)
    )
    expected = [
        build_bpe_encoding(byte_ranks(vocab_name)).encode_ordinary(text or "")
        for text in texts
    ]
    assert_rows_equal(
        decode_tokens(encoded_df, tokenizer_path(vocab_name)).select(
            "token_ids", "n_tokens", "decoded_text"
        ),
        [
            (ids, len(ids), text or "")
            for ids, text in zip(expected, texts, strict=True)
        ],
    )


def test_pretokenization_matches_tiktoken_for_every_character(table):
    """The contraction is a separate piece after a letter or digit, but a preceding symbol absorbs its apostrophe."""
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = ["'s".join(batch) for batch in batched(characters, 20_000)]
    encoded_df = encode_texts(
        table(DOCS_SCHEMA, enumerate(texts)),
        tokenizer_path("byte_bpe_multi_50k.tiktoken"),
        packed=True,
    )
    encode = build_bpe_encoding(byte_ranks()).encode_ordinary
    assert [
        row.doc_id
        for row in encoded_df.collect()
        if unpack_token_ids(row.token_ids) != encode(row.text)
    ] == []


def test_rejects_pattern_with_capturing_groups(table):
    with pytest.raises(ValueError, match="capturing"):
        encode_texts(
            table(DOCS_SCHEMA, []),
            tokenizer_path("byte_bpe_50k.tiktoken"),
            pattern="(a)|b",
        )


def test_invalid_token_ids_decode_to_replacement_characters(table):
    letter_id = byte_ranks()[b"a"]
    lead_byte_id = byte_ranks()[b"\xc3"]
    tokens_df = table(
        "token_ids array<int>", [([letter_id, -1, None, 10**6, lead_byte_id],), (None,)]
    )
    decoded_df = decode_tokens(tokens_df, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert_rows_equal(decoded_df.select("decoded_text"), [("a" + "�" * 4,), ("",)])


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, table, tmp_path):
    cache_dir = str(tmp_path / "cache")
    model_path = tokenizer_path("byte_bpe_50k.json")
    rows = [
        (1, "one two"),
        (1, "one two"),
        (2, "one two"),
        (3, None),
        (4, ""),
        (None, "a <|endoftext|> b"),
    ]
    tokenizer = tokenizers.Tokenizer.from_file(model_path)
    expected = [
        (
            i,
            len(text or ""),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for i, text in rows
    ]
    assert_rows_equal(
        count_tokens(table(DOCS_SCHEMA, rows[:4]), model_path, cache_dir), expected[:4]
    )
    assert spark.read.parquet(cache_dir).count() == 2
    assert_rows_equal(
        count_tokens(table(DOCS_SCHEMA, rows), model_path, cache_dir), expected
    )
    assert spark.read.parquet(cache_dir).count() == 3
    count_tokens(
        table(DOCS_SCHEMA, rows), tokenizer_path("piece_bpe_32k.model"), cache_dir
    )
    assert spark.read.parquet(cache_dir).count() == 6


def test_reuses_cached_counts_for_same_normalized_text(spark, table, tmp_path):
    cache_dir = str(tmp_path / "first")
    modified_cache_dir = str(tmp_path / "altered")
    model_path = tokenizer_path("word_bpe_49k.json")
    count_tokens(table(DOCS_SCHEMA, [(1, "one two")]), model_path, cache_dir)
    spark.read.parquet(cache_dir).withColumn(
        "n_tokens", lit(99).cast("long")
    ).write.parquet(modified_cache_dir)
    assert_rows_equal(
        count_tokens(
            table(DOCS_SCHEMA, [(2, "ONE Two")]),
            model_path,
            modified_cache_dir,
            normalize=lower,
        ),
        [(2, 7, 99)],
    )
