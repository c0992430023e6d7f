"""String matching and replacement. Patterns are Java regular expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace literal substrings sequentially, in mapping order."""
    text = text.cast("string")
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def strip_pattern(text: Column, pattern: str) -> Column:
    """Remove every match of ``pattern``."""
    return regexp_replace(text, pattern, "")


def extract_pattern(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match. Return null, not an empty string, if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def like(text: Column, pattern: str) -> Column:
    """Match a SQL LIKE pattern (``%`` and ``_`` wildcards), ignoring case for ASCII letters only.

    Backslashes are literal. A pattern without ASCII letters needs no case folding, so it can still be pushed
    down to the scan.
    """
    if any(char in string.ascii_letters for char in pattern):
        text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return text.like(pattern.translate(_ASCII_LOWERCASE_TABLE).replace("\\", "\\\\"))
