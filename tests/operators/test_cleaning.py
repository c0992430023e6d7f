"""Tests for column selection, null handling, deduplication and profiling, using raw source column names."""

import pytest

from tallymill.operators import cleaning, profiling
from tests.helpers import assert_rows_equal, collect_rows

SCHEMA = "`No.` int, `Price (USA)` double, `Price note` string"


def test_selects_columns_by_name_and_type_ignoring_missing(table):
    df = table(SCHEMA, [])
    assert cleaning.select_columns(df, contains="Price").columns == [
        "Price (USA)",
        "Price note",
    ]
    assert cleaning.select_columns(df, kind="numeric").columns == ["No.", "Price (USA)"]
    assert cleaning.select_columns(
        df, kind="text", names=["No.", "Price note", "gone"]
    ).columns == ["Price note"]


def test_sentinels_and_nan_become_null(table):
    df = table(SCHEMA, [(1, float("nan"), "-"), (2, 1.5, " -"), (3, None, "--")])
    assert_rows_equal(
        cleaning.sentinels_to_null(df, ["-"]),
        [(1, None, None), (2, 1.5, " -"), (3, None, "--")],
    )


def test_integers_are_not_treated_as_nan(table):
    rows = [(0,), (2**62 + 1,)]
    assert_rows_equal(cleaning.sentinels_to_null(table("id bigint", rows), ["-"]), rows)


def test_filter_missing_drops_or_keeps_rows_with_nulls(table):
    df = table(SCHEMA, [(1, None, "a"), (2, 1.0, None), (None, None, None)])
    assert_rows_equal(
        cleaning.filter_missing(df, ["No.", "Price (USA)"]), [(2, 1.0, None)]
    )
    assert_rows_equal(
        cleaning.filter_missing(df, ["No.", "Price (USA)"], keep=True),
        [(1, None, "a"), (None,) * 3],
    )


def test_deduplication_treats_nulls_as_equal(table):
    df = table(
        SCHEMA,
        [
            (3, None, "a"),
            (2, None, "a"),
            (2, None, "a"),
            (1, 0.0, None),
            (4, -0.0, None),
        ],
    )
    assert cleaning.drop_duplicate_rows(df).count() == 4
    assert_rows_equal(
        cleaning.drop_duplicate_rows(df, ["No."]), [(2, None, "a"), (1, 0.0, None)]
    )
    assert_rows_equal(profiling.duplicate_count(df), [(5, 4, 1)])


def test_deduplication_compares_composite_keys_lexicographically(table):
    df = table(
        "file string, record int, value int", [("b", 1, 0), ("a", 9, 0), ("a", 10, 0)]
    )
    assert_rows_equal(
        cleaning.drop_duplicate_rows(df, ["file", "record"]), [("a", 9, 0)]
    )


def test_mean_imputation_does_not_truncate_to_integer(table):
    df = table(SCHEMA, [(1, None, None), (2, None, None), (None, None, None)])
    assert_rows_equal(
        cleaning.impute_mean(df, ["No.", "Price (USA)"]),
        [(n, None, None) for n in (1.0, 2.0, 1.5)],
    )


def test_mean_imputation_preserves_constant_column(table):
    imputed_df = cleaning.impute_mean(
        table("size double", [(0.1,)] * 3 + [(None,)]), ["size"]
    )
    assert set(collect_rows(imputed_df)) == {(0.1,)}


@pytest.mark.parametrize(
    ("values", "mode"),
    [
        (["b", "b", "a"], "b"),
        (["a", "B"], "B"),
        (["🌿", "\uffee"], "\uffee"),
        ([], None),
    ],
)
def test_mode_imputation_breaks_ties_by_smallest_value(table, values, mode):
    imputed_df = cleaning.impute_mode(
        table("text string", zip([*values, None, None, None])), ["text"]
    )
    assert_rows_equal(imputed_df, zip([*values, mode, mode, mode]))


def test_computes_fill_values_for_numeric_only_and_string_only_tables(table):
    assert cleaning.learn_fill_values(table("n int", [(1,), (2,)])) == {"n": 1.5}
    assert_rows_equal(
        cleaning.fill_value_report(table("t string", [("a",), (None,)])),
        [("t", 1, None, "a")],
    )


def test_schema_profile_handles_empty_table(table):
    expected = [
        ("No.", 1, "int"),
        ("Price (USA)", 2, "double"),
        ("Price note", 3, "string"),
    ]
    assert_rows_equal(
        profiling.schema_profile(table(SCHEMA, [])),
        [(*row, 0, 0, 0) for row in expected],
    )


def test_distinct_estimates_count_empty_strings_and_distinguish_null_positions(table):
    df = table(
        "a string, b string",
        [("x", None), (None, "x"), ("", None), (None, None), (None, None)],
    )
    assert_rows_equal(
        profiling.distinct_estimates(df), [("a", 2, 2), ("b", 1, 1), ("(record)", 5, 4)]
    )
    assert_rows_equal(
        profiling.distinct_estimates(df.limit(0)),
        [("a", 0, 0), ("b", 0, 0), ("(record)", 0, 0)],
    )
