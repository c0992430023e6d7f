"""Tests for the CLI and the README example."""

import re
from pathlib import Path

import pytest

from tallymill.cli import main
from tallymill.plans.catalog import named_queries
from tests import awkward_tables
from tests.helpers import settings


def test_every_query_is_listed_with_a_description(capsys):
    main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries()) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_readme_example_runs(spark, tmp_path, capsys):
    (tmp_path / "phones.csv").write_bytes(awkward_tables.make_spec_file_rows()[0][2])
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    example = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1]
    exec(example.replace("phones.csv", f"{tmp_path}/phones.csv"), {"spark": spark})
    assert "Company Name_A" in capsys.readouterr().out
