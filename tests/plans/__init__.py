"""Tests for ``tallymill.plans``."""
