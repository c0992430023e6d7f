"""Tests that batch and streaming directory reads discover every input file."""

import pytest
from tallymill.sources.folders import log_new_files, scan_files, stream_files
from tests.builders import write_files
from tests.helpers import assert_rows_equal, get_physical_plan

FILES = [
    ("train/cat/a.png", b"1"),
    ("train/cat/_DSC1.png", b"2"),
    ("train/cat/empty.png", b""),
    ("train/_other/b.png", b"3"),
    (".hidden/100% [a]*: ї.png", b"4"),
]


def test_scan_finds_all_files_regardless_of_name_or_size(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "my files", [*FILES, ("train/cat/.a.png.crc", b"Hadoop's checksum")]
    )
    assert_rows_equal(scan_files(spark, input_dir, "path"), FILES)
    assert_rows_equal(
        scan_files(spark, f"{input_dir}/train/cat/_DSC1.png", "path"),
        [("_DSC1.png", b"2")],
    )
    with pytest.raises(FileNotFoundError):
        scan_files(spark, f"{input_dir}/absent", "path")


def test_path_filter_is_pushed_down_before_file_reads(spark, tmp_path):
    plan = get_physical_plan(
        scan_files(spark, write_files(tmp_path, FILES), "path").filter(
            "path LIKE '%a.png'"
        )
    )
    assert plan.index("ArrowEvalPython") < plan.index("EndsWith")


def test_running_stream_processes_each_logged_file_exactly_once(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES[:3])
    log_dir = f"{tmp_path}/log"
    batches = []
    stream_df = stream_files(
        spark, input_dir, "path", files_per_batch=2, log_dir=log_dir
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/progress")
    try:
        query.processAllAvailable()
        log_new_files(spark, write_files(tmp_path / "in", FILES[3:]), log_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(file for batch in batches for file in batch) == sorted(FILES)
    assert max(map(len, batches)) == 2
