"""Tests for row numbering, top-k selection and the deterministic train/test split."""

import math
import random

import pytest
from pyspark.sql.functions import desc

from tallymill.operators import splitting
from tallymill.operators.ordering import add_row_numbers, top_k, top_k_per_group
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    get_partition_sizes,
    collect_rows,
)


def test_row_numbers_follow_sort_order_across_partitions(table, like_a_cluster):
    values = random.Random(1).sample(range(-500, 500), 400)
    numbered_df = add_row_numbers(
        table("value int", zip([None, *values])), [desc("value")], start=-3
    )
    assert len(get_partition_sizes(numbered_df)) == 8
    assert collect_rows(numbered_df) == [
        (v, n) for n, v in enumerate([*sorted(values, reverse=True), None], -3)
    ]


def test_row_numbering_spreads_skewed_key_across_partitions(spark, like_a_cluster):
    df = spark.range(0, 24_000, numPartitions=24).selectExpr(
        "if(id % 4 = 0, id, 7) AS value"
    )
    numbered_df = add_row_numbers(df, ["value"])
    assert max(get_partition_sizes(numbered_df)) < 24_000 / 4
    assert collect_rows(numbered_df) == [
        (value, n) for n, (value,) in enumerate(sorted(collect_rows(df)), 1)
    ]


def test_row_numbering_handles_empty_table(table):
    assert collect_rows(add_row_numbers(table("value int", []), ["value"])) == []


def test_top_k_returns_exactly_k_rows_with_ties(table):
    df = table("value int", [(5,), (None,), (5,), (9,), (5,)])
    assert collect_rows(top_k(df, [desc("value")], 3)) == [(1, 9), (2, 5), (3, 5)]
    assert collect_rows(top_k(df, ["value"], 1)) == [(1, None)]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(1000).selectExpr("id % 2 AS parity", "id"), ["parity"], ["id"], 2
    )
    assert_rows_equal(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def get_test_split_rows(df, **options):
    split_df = splitting.train_test_split(df, df.columns, **options)
    assert split_df.count() == df.count()
    return set(collect_rows(split_df.filter("data_split = 'test'")))


@pytest.mark.parametrize("size", [0, 1, 5, 15, 16])
def test_default_test_split_is_20_percent_rounded_up(spark, size):
    assert len(get_test_split_rows(spark.range(size))) == math.ceil(size / 5)


def test_split_depends_only_on_key_and_seed(spark, monkeypatch):
    df = spark.range(3000).selectExpr("concat('file ', id % 7) AS file", "id")
    test_rows = get_test_split_rows(df)
    assert (
        get_test_split_rows(df.repartition(5).sortWithinPartitions(desc("id")))
        == test_rows
    )
    assert len(get_test_split_rows(df, seed=1) & test_rows) == pytest.approx(
        120, abs=45
    )
    assert len(get_test_split_rows(df, exact=False) ^ test_rows) < 90

    monkeypatch.setattr(splitting, "MAX_ROWS_TO_SORT", 0)
    assert get_test_split_rows(df) == test_rows


def test_rejects_split_fraction_outside_0_to_1(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.train_test_split(spark.range(1), ["id"], test=20)
