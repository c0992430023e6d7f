"""Tests for ``tallymill.functions``."""
