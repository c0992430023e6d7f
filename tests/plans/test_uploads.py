"""Tests for chunked upload processing against a reference that parses whole files by character and cleans them with pandas."""

import math

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from tallymill.plans.phones.explore import run_exploration
from tallymill.plans.phones.uploads import (
    map_headers_to_columns,
    explore_uploads,
    load_uploads,
    train_on_uploads,
)
from tests.builders import write_files
from tests.helpers import assert_rows_equal, read_report, collect_rows, settings

KEY_COLUMNS = ["file_name", "record_no"]


def make_csv_with_long_notes() -> bytes:
    """Build a CSV with ten records of 30 KB each, padded with synthetic notes."""
    notes = "🌿,\n" * 5_000
    return "\n".join(
        ["Price,size,notes", *(f'{7 * n},{n},"{notes}"' for n in range(10))]
    ).encode()


def test_undecodable_file_is_reported_and_existing_table_is_preserved(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", [("good.csv", "Ціна\n1\n".encode("cp1251"))]
    )
    loaded_rows = collect_rows(
        load_uploads(spark, input_dir, f"{tmp_path}/out", ["utf-8", "cp1251"])
    )
    assert sorted(loaded_rows) == [
        ("good.csv", 0, "cp1251", ["Ціна"]),
        ("good.csv", 1, "cp1251", ["1"]),
    ]
    write_files(tmp_path / "in", [("bad.csv", b"a\n1\n\x98\n")])
    with pytest.raises(SparkRuntimeException, match="decodes bad.csv"):
        load_uploads(spark, input_dir, f"{tmp_path}/out", ["utf-8", "cp1251"])
    assert spark.read.parquet(f"{tmp_path}/out/records").count() == 2


def test_uses_fallback_target_and_skips_charts_for_missing_columns(spark, tmp_path):
    lines = [
        "Z Price,price index,A Price,record_no",
        *(f"{7 * n},{n},1,x" for n in range(10)),
    ]
    input_dir = write_files(
        tmp_path / "in", [("b.csv", b"B Price\n"), ("a.csv", "\n".join(lines).encode())]
    )
    predictions_df = train_on_uploads(spark, input_dir, f"{tmp_path}/model")
    assert_rows_equal(
        predictions_df.select("actual", "predicted"),
        [(7.0 * n, 7.0 * n) for n in range(10)],
    )
    column_roles = {
        row["header_name"]: row["used_as"]
        for row in read_report(tmp_path / "model/reports/columns")
    }
    unused_columns = dict.fromkeys(["A Price", "record_no", "B Price"], "")
    assert column_roles == {
        "Z Price": "target",
        "price index": "numeric feature",
        **unused_columns,
    }

    summary_df = explore_uploads(spark, input_dir, f"{tmp_path}/explore").select(
        "header_name", "parsed_count", "q2"
    )
    assert_rows_equal(
        summary_df, [("Z Price", 10, 31.5), ("A Price", 10, 1.0), ("B Price", 0, None)]
    )
    assert not list(tmp_path.glob("explore/reports/weight*"))


def test_training_fails_without_price_column(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", [("a.csv", b"price\n8\n")])
    assert explore_uploads(spark, input_dir, f"{tmp_path}/explore").isEmpty()
    with pytest.raises(ValueError, match="no file has a price column"):
        train_on_uploads(spark, input_dir, f"{tmp_path}/model")


def test_colliding_headers_map_to_unique_column_names():
    column_mapping = map_headers_to_columns(
        ["ram", "RAM", " RAM", "", "Ціна", "Weight", "file_name"]
    )
    assert list(column_mapping.values()) == [
        "ram_2",
        "ram",
        "ram_3",
        "column",
        "column_2",
        "weight_2",
        "file_name_2",
    ]
