"""Shared fixtures for the corpus data directories."""

import pytest


@pytest.fixture(scope="session", params=["sample_dir", "special_dir"])
def corpus_dir(request) -> str:
    """Return the corpus directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
