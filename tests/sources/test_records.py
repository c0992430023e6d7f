"""Tests for JSON, database table and directory sources. The malformed JSON is synthetic."""

import json
import random
from datetime import date
from tallymill.sources.folders import scan_files
from tallymill.sources.json import from_json_records, json_sink
from tests.builders import write_files
from tests.helpers import assert_rows_equal, settings

INVALID_JSON_OBJECTS = [
    *(None, "", "null", '"text"', "[{}]"),
    *(
        '{"name":"a"',
        '{"name":"a",}',
        "{'name':'a'}",
        '{"x":NaN}',
        '{"x":01}',
        '{"name":"a\tb"}',
    ),
    *('{"name":"a"} x', '{"name":"a"}]', "{}{}", "{},{}", "null,{}", '{},{"_seal":0}]'),
]
VALID_JSON_OBJECTS = {
    ' {"name":"\\u0041\\ud83c\\udf3f ","size":3,"extra":[{"name":"no"}]}\n': (
        "A🌿 ",
        3,
    ),
    '{"name":"first","name":"last"}': ("last", None),
    '{"name":"first","name":null}': (None, None),
    '{"name":"12","size":"large"}': ("12", None),
    '{"name":12}': (None, None),
    '{"name":1e999}': (None, None),
    '{"name":["a"],"size":1}': (None, 1),
    '{"name":{"a":1,"a":2},"size":1}': (None, 1),
    '{"Name":"a","_seal":"own"}': (None, None),
    "{}": (None, None),
}


def test_valid_record_requires_single_strict_json_object(table):
    parsed_df = from_json_records(
        table("body string", zip([*INVALID_JSON_OBJECTS, *VALID_JSON_OBJECTS])),
        "body",
        "name string, size int",
    )
    expected_invalid = [(body, False, None, None) for body in INVALID_JSON_OBJECTS]
    assert_rows_equal(
        parsed_df,
        expected_invalid
        + [(body, True, *values) for body, values in VALID_JSON_OBJECTS.items()],
    )


def test_fuzzed_json_parsing_matches_stdlib(table):
    rng = random.Random(1)
    valid_bodies = [
        '{"name":"Ада \\"x\\" \\u0041","day":"2024-09-01"}',
        '{"a":[1,2.5e3,{}],"day":{"b":[true]},"name":""}',
    ]
    expected = {}
    for _ in range(4000):
        chars = list(rng.choice(valid_bodies))
        chars[rng.randrange(len(chars))] = rng.choice(["", *'{}[],:"\\ \t\0-0e'])
        body = "".join(chars)
        try:
            values = [json.loads(body).get(key) for key in ("name", "day")]
            expected[body] = (
                True,
                *(value if isinstance(value, str) else None for value in values),
            )
        except ValueError:
            expected[body] = (False, None, None)
    parsed_df = from_json_records(
        table("body string", zip(expected)), "body", "name string, day string"
    )
    assert_rows_equal(parsed_df, [(body, *values) for body, values in expected.items()])


def test_json_sink_preserves_nulls_and_line_breaks(table, tmp_path):
    json_sink(table("old int", [(1,)]), str(tmp_path))
    lines_df = json_sink(
        table(
            "name string, day date, gap int", [("a\r\n\u2028", date(2024, 2, 9), None)]
        ),
        str(tmp_path),
    )
    records = [json.loads(line) for (line,) in lines_df.collect()]
    assert records == [{"name": "a\r\n\u2028", "day": "2024-02-09", "gap": None}]


def test_scan_files_returns_relative_paths(spark, tmp_path):
    files = [("train/схил/set 2/a+b%20.png", b"1"), ("top.txt", b"2")]
    assert_rows_equal(
        scan_files(spark, write_files(tmp_path / "my фото", files) + "/", "file_path"),
        files,
    )
