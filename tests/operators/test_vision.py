"""Tests for Spark image operators, frozen backbones and the softmax head."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.operators import arrow_stage, backbones, images
from tallymill.operators.classifier import SoftmaxHead, classification_metrics
from tallymill.operators.minibatches import BatchSchedule, fit_in_batches
from tallymill.operators.training import Schedule, fit_classifier
from tallymill.shipping import MAX_MODEL_BYTES_SETTING
from tests.brute_force import images as brute_force
from tests.builders import build_channel_mean_model, make_random_pixels, png
from tests.helpers import assert_rows_equal, settings

FILES_SCHEMA = "file_path string, file_bytes binary"
EXAMPLES_SCHEMA = "data_split string, class_name string, features array<double>"
STORED_PIXELS = make_random_pixels(4, 6, 9)
SHORT_SCHEDULE = Schedule(epochs=4)


@pytest.fixture(scope="module")
def files(table):
    return images.labelled_images(
        table(
            FILES_SCHEMA,
            [("train/a/1.png", png(STORED_PIXELS)), ("train/a/2.png", b"")],
        )
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (images.decode_images, STORED_PIXELS.transpose(2, 0, 1)),
        (images.resize_images, brute_force.resize_image(STORED_PIXELS)),
        (images.normalize_images, brute_force.normalize_image(STORED_PIXELS)),
    ],
)
def test_image_operators_return_channels_first_pixels(files, operator, expected):
    valid_row, invalid_row = operator(files).orderBy("file_path").collect()
    np.testing.assert_allclose(
        np.reshape(valid_row.pixels, (3, valid_row.height, valid_row.width)),
        expected,
        rtol=1e-6,
    )
    assert (
        valid_row.readable,
        invalid_row.readable,
        invalid_row.height,
        invalid_row.pixels,
    ) == (True, False, None, None)


def test_flips_depend_on_seed_and_epoch_but_not_on_partitions(table):
    images_df = images.labelled_images(
        table(
            FILES_SCHEMA,
            [(f"train/a/{n}.png", png(STORED_PIXELS[:1])) for n in range(64)],
        )
    )

    def get_flipped_paths(df, seed, epoch):
        return set(
            images.flip_images(df, seed, epoch)
            .filter("flipped")
            .select("file_path")
            .collect()
        )

    baseline = get_flipped_paths(images_df, 1, 1)
    assert baseline == get_flipped_paths(images_df.repartition(3), 1, 1)
    assert baseline != get_flipped_paths(
        images_df, 1, 2
    ) and baseline != get_flipped_paths(images_df, 2, 1)


def test_embed_images_accepts_callable_backbone(files):
    def extract_top_corners(batch):
        return [image[0, 0, [0, -1]] for image in batch]

    embeddings_df = images.embed_images(
        files, extract_top_corners, batch_size=1, also_mirrored=lit(True)
    )
    valid_row, invalid_row = embeddings_df.orderBy("file_path").collect()
    assert valid_row.features == pytest.approx(
        brute_force.normalize_image(STORED_PIXELS)[0, 0, [0, -1]]
    )
    assert valid_row.mirrored_features == valid_row.features[::-1]
    assert (
        invalid_row.readable,
        invalid_row.features,
        invalid_row.mirrored_features,
    ) == (False, None, None)


def test_embed_images_accepts_onnx_backbone(spark, files, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_channel_mean_model())
    network = backbones.OnnxNetwork.from_file(spark, f"{tmp_path}/network.onnx")
    expected = brute_force.normalize_image(STORED_PIXELS)
    assert list(network([expected])) == [
        pytest.approx(expected.mean(axis=(1, 2)), abs=1e-4)
    ]

    valid_row, invalid_row = (
        images.embed_images(files, network).orderBy("file_path").collect()
    )
    assert (valid_row.features, invalid_row.features) == (
        pytest.approx(expected.mean(axis=(1, 2)), abs=1e-4),
        None,
    )


def test_max_model_bytes_applies_to_all_model_types(spark, table, tmp_path):
    filters_df = table(
        "filter_id int, bias float, kernel array<float>", [(1, 0.0, [0.0] * 768)]
    )
    (tmp_path / "network.onnx").write_bytes(build_channel_mean_model())
    SoftmaxHead(("a",), np.zeros((1, 9)), np.zeros(1)).save(spark, f"{tmp_path}/head")
    model_factories = [
        lambda: backbones.PatchFilters.from_table(filters_df),
        lambda: backbones.OnnxNetwork.from_file(spark, f"{tmp_path}/network.onnx"),
        lambda: SoftmaxHead.load(spark, f"{tmp_path}/head"),
        lambda: fit_classifier(table(EXAMPLES_SCHEMA, make_separable_rows("train"))),
    ]
    for create_model in model_factories:
        with settings(spark, {MAX_MODEL_BYTES_SETTING: "40"}), pytest.raises(
            ValueError, match="bytes in every task"
        ):
            create_model()


def test_scores_are_independent_of_row_position_and_partitioning(table):
    rng = np.random.default_rng(0)
    head = SoftmaxHead(tuple("abcde"), rng.normal(size=(5, 131)), rng.normal(size=5))
    vectors = rng.normal(size=(3, 131))
    rows = [
        (n % 4, vectors[n % 4].tolist() if n % 4 < 3 else None) for n in range(1025)
    ]
    df = table("kind int, features array<double>", rows)
    predictions = (
        head.predict(df.coalesce(1))
        .union(head.predict(df.repartition(7)))
        .distinct()
        .orderBy("kind")
        .collect()
    )
    assert [row.kind for row in predictions] == [0, 1, 2, 3]
    np.testing.assert_allclose(
        [row.scores for row in predictions[:3]], vectors @ head.weights.T + head.biases
    )


def test_softmax_head_save_and_load_preserves_predictions(spark, table, tmp_path):
    head = SoftmaxHead(
        ("A", "b"), np.array([[1.0, 0.0], [0.0, 1 / 3]]), np.array([0.0, 1.0])
    )
    head.save(spark, str(tmp_path))
    df = table(
        "label int, features array<double>",
        [(0, [1.0, 0.0]), (1, [2000.0, 0.0]), (None, None)],
    )
    predictions_df = SoftmaxHead.load(spark, str(tmp_path)).predict(df)

    assert predictions_df.collect() == head.predict(df).collect()
    assert_rows_equal(
        predictions_df.drop("scores"),
        [(0, "A", 0.5), (1, "A", 1.0), (None, None, None)],
    )
    assert_rows_equal(
        classification_metrics(predictions_df.dropna()),
        [(2, 1, (math.log(2) + 1999) / 2, 0.5)],
    )


def make_separable_rows(split, flipped=False):
    return [
        (split, "ab"[(n % 2) ^ flipped], [1000 + n % 2 + n / 100, 7.0])
        for n in range(20)
    ]


def test_validation_rows_select_best_epoch_without_affecting_weights(table):
    train_only = fit_classifier(
        table(EXAMPLES_SCHEMA, make_separable_rows("train")), SHORT_SCHEDULE
    )
    mislabelled_rows = [
        *make_separable_rows("val", flipped=True),
        ("val", "unknown", [0.0, 0.0]),
    ]
    with_validation = fit_classifier(
        table(EXAMPLES_SCHEMA, make_separable_rows("train") + mislabelled_rows),
        SHORT_SCHEDULE,
    )

    np.testing.assert_allclose(
        with_validation.last.weights, train_only.last.weights, atol=1e-6
    )
    assert (
        train_only.history[-2].accuracy,
        train_only.history[-1],
        train_only.best_epoch,
    ) == (1, (4, "val", 0, None, None), 1)
    assert (
        with_validation.history[-1].row_count,
        with_validation.history[-1].accuracy,
    ) == (20, 0)


def test_shuffle_gradient_aggregation_matches_driver_aggregation(table, monkeypatch):
    examples_df = table(EXAMPLES_SCHEMA, make_separable_rows("train")[1:])
    baseline_head = fit_classifier(examples_df, SHORT_SCHEDULE).last
    monkeypatch.setattr(arrow_stage, "MAX_COLLECTED_NUMBERS", 0)
    np.testing.assert_allclose(
        fit_classifier(examples_df, SHORT_SCHEDULE).last.weights,
        baseline_head.weights,
        atol=1e-9,
    )


def test_variant_features_are_used_only_in_flagged_epochs(table):
    schema = f"{EXAMPLES_SCHEMA}, variant_features array<double>, variant_epochs array<boolean>"
    rows = [
        ("train", name, [sign], [-sign], [False, False, True])
        for name, sign in (("a", 1.0), ("b", -1.0))
    ]
    history = fit_classifier(table(schema, rows), Schedule(epochs=2)).history
    assert [metrics.accuracy for metrics in history if metrics.phase == "train"] == [
        1,
        0,
    ]


def test_predictions_are_null_without_training_rows(table):
    examples_df = table(EXAMPLES_SCHEMA, make_separable_rows("val"))
    result = fit_classifier(examples_df, Schedule(epochs=1))
    assert [metrics.row_count for metrics in result.history] == [0, 0]
    assert (
        result.best.predict(examples_df).filter("predicted_class IS NOT NULL").isEmpty()
    )


def make_examples_with_ids(table, rows):
    return table(
        f"id int, {EXAMPLES_SCHEMA}",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def test_single_minibatch_matches_full_batch_training(table):
    examples_df = make_examples_with_ids(
        table, make_separable_rows("train")[1:] + make_separable_rows("val")
    )
    full_batch = fit_classifier(examples_df, Schedule(3, rate=0.001, standardize=False))
    minibatch = fit_in_batches(examples_df, "id", BatchSchedule(3, batch_size=19))
    np.testing.assert_allclose(minibatch.last.weights, full_batch.last.weights)
    assert [m.loss for m in minibatch.history[1::2]] == pytest.approx(
        [m.loss for m in full_batch.history[1::2]]
    )
    pre_update_losses = [math.log(2), *(m.loss for m in full_batch.history[:3:2])]
    assert [m.loss for m in minibatch.history[::2]] == pytest.approx(pre_update_losses)


def test_sequence_count_is_independent_of_default_parallelism(spark, table):
    num_sequences = spark.sparkContext.defaultParallelism + 2
    examples_df = make_examples_with_ids(
        table,
        [
            ("train", "ab"[n % 2], [n % 2 - 0.5, math.sin(n)])
            for n in range(20 * num_sequences)
        ],
    )
    single_update_kwargs = {
        "epochs": 1,
        "batch_size": 20 * num_sequences,
        "min_sequence_rows": 20,
    }
    assert (
        fit_in_batches(
            examples_df, "id", BatchSchedule(**single_update_kwargs)
        ).update_counts[0]
        == num_sequences
    )
    assert (
        fit_in_batches(
            examples_df, "id", BatchSchedule(**single_update_kwargs, max_sequences=2)
        ).update_counts[0]
        == 2
    )


def test_sequences_use_each_row_once_per_epoch_and_do_not_train_on_validation_rows(
    spark, table
):
    rows = [("train", "ab"[n % 2], [n % 2 - 0.5, math.sin(n)]) for n in range(203)]
    schedule = BatchSchedule(epochs=3, batch_size=10, rate=0.05, min_sequence_rows=100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        train_only = fit_in_batches(make_examples_with_ids(table, rows), "id", schedule)
        with_validation = fit_in_batches(
            make_examples_with_ids(table, rows + [("val", "a", [0.5, 0.0])] * 40),
            "id",
            schedule,
        )
    np.testing.assert_allclose(with_validation.last.weights, train_only.last.weights)
    assert [m.row_count for m in with_validation.history] == [203, 40] * 3
    assert all(
        21 <= count <= 22 for count in with_validation.update_counts[::2]
    ) and not any(with_validation.update_counts[1::2])
    assert [m.accuracy for m in with_validation.history[-2:]] == [1, 0]
