"""Tests for ``tallymill.operators``."""
