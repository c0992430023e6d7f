"""Tests for ``tallymill.streaming``."""
