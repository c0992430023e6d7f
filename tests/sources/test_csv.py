"""Tests for loading CSV datasets and raw CSV files. The malformed files are synthetic."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.plans.logistics.tables import UNITS, load_csv, open_table
from tests.builders import write_files
from tests.helpers import assert_rows_equal, settings

FILES_SCHEMA = "file_name string, file_bytes binary"
UNITS_HEADER = "unit_id,unit_name,supplies_available,base_location"
TEXTS = [
    " a ",
    'say "hi"',
    '"',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "\0",
    "é",
    "e\u0301",
    "NA",
]


@pytest.mark.parametrize(
    "ends",
    [
        ["\n"] * 4,
        ["\r\n"] * 4,
        ["\r\n", "\n", "\n", "\r\n"],
        ["\n", "\r\n\r\n", "\r\n", ""],
    ],
)
def test_load_csv_preserves_records_regardless_of_line_endings(spark, tmp_path, ends):
    lines = [UNITS_HEADER, '1,"a\r\nb",5,Київ', "  ", "2,c\rd,,"]
    content = "".join(
        line + line_ending for line, line_ending in zip(lines, ends, strict=True)
    )
    loaded_df = load_csv(
        spark,
        UNITS,
        write_files(tmp_path / "in", [("a.csv", content.encode())]),
        str(tmp_path),
    )
    assert_rows_equal(
        loaded_df,
        [(1, "a\r\nb", 5, "Київ"), (None, None, None, None), (2, "c\rd", None, None)],
    )


@pytest.mark.parametrize(
    ("line", "reason"),
    [("2,b,5,x,surplus", "too_many_cells"), ('2,"b', "unclosed_quote")],
)
def test_load_csv_fails_on_malformed_record_and_preserves_existing_table(
    spark, table, tmp_path, line, reason
):
    open_table(spark, UNITS, str(tmp_path)).replace(
        table(UNITS.schema, [(9, "old", 1, "x")])
    )
    input_dir = write_files(
        tmp_path / "in", [("a.csv", f"{UNITS_HEADER}\n1,a,5,x\n{line}\n".encode())]
    )
    with pytest.raises(
        SparkRuntimeException, match=f"record 2 of .*a.csv is rejected: {reason}"
    ):
        load_csv(spark, UNITS, input_dir, str(tmp_path))
    assert_rows_equal(
        open_table(spark, UNITS, str(tmp_path)).read(), [(9, "old", 1, "x")]
    )
