"""Tests for the salted lookup join, using skewed data where one key accounts for a third of the rows."""

import pytest
from pyspark.sql.functions import col

from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    get_partition_sizes,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def sides(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS key"
    )
    return skewed_df, materialize(skewed_df.filter("key != 2").groupBy("key").count())


def test_salted_join_distributes_hot_key_and_matches_left_join(sides, like_a_cluster):
    skewed_df, lookup_df = sides
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, "key", "count", col("id"), rows_per_salt=50
    )
    assert max(get_partition_sizes(joined_df)) < 2_000
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))


def test_small_lookup_join_avoids_shuffle(sides):
    assert "hashpartitioning" not in get_physical_plan(
        salted_lookup_join(*sides, "key", "count", col("id"), rows_per_salt=50)
    )
