"""Tests for ``tallymill.sources``."""
