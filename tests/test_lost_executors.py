"""Tests that results are unchanged when recomputed after executor loss."""

import numpy as np
import pytest

from tallymill.operators.arrow_stage import ArraySumAggregator
from tallymill.operators.ordering import add_row_numbers
from tallymill.operators.quartiles import box_stats
from tallymill.operators.relations import child_list_pieces
from tallymill.operators.splitting import train_test_split
from tallymill.operators.training import Schedule, fit_classifier
from tests.helpers import assert_rows_equal, collect_rows


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks to force recomputation."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    java_context.sc().env().mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: add_row_numbers(df, ["key"]), id="numbers of tied rows"
        ),
        pytest.param(lambda df: train_test_split(df, ["id"]), id="split"),
        pytest.param(
            lambda df: box_stats(df, "id", ["key"], exact=False),
            id="boxes from sketches",
        ),
        pytest.param(
            lambda df: child_list_pieces(
                df.filter("id < 2"), df, "key", "name", "id", "name"
            ),
            id="lists",
        ),
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, like_a_cluster, operator):
    result_df = operator(
        spark.range(30_000)
        .selectExpr("id", "id % 2 AS key", "string(id) AS name")
        .repartition(5)
    )
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)


def test_training_recovers_from_executor_loss_before_every_pass(spark, monkeypatch):
    columns = (
        "'train' AS data_split",
        "string(id % 3) AS class_name",
        "array(sin(id)) AS features",
    )
    examples_df = spark.range(200).repartition(3).selectExpr(*columns)
    baseline = fit_classifier(examples_df, Schedule(epochs=3))
    original_sum = ArraySumAggregator.sum

    def sum_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_sum(*args)

    monkeypatch.setattr(ArraySumAggregator, "sum", sum_after_executor_loss)
    np.testing.assert_allclose(
        fit_classifier(examples_df, Schedule(epochs=3)).last.weights,
        baseline.last.weights,
    )
