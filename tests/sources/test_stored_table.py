"""Tests for atomic writes to stored tables and the sequential IDs that rely on them."""

import pytest
from tallymill.sources import filesystem

SCHEMA = "id bigint, name string"


def test_atomic_write_fails_if_version_already_exists(spark, tmp_path):
    filesystem.write_text_atomically(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        filesystem.write_text_atomically(spark, f"{tmp_path}/1.json", "second")
    assert (
        filesystem.read_text(
            spark, filesystem.last_glob_match(spark, f"{tmp_path}/*.json")
        )
        == "first"
    )
