"""Column expressions, plus small per-row helpers for operations with no Spark built-in."""
