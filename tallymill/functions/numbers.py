"""Parse numbers from strings. Invalid values become null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit, nanvl, transform, when

from tallymill.functions.text import extract_pattern, replace_literals, strip_pattern

# A cast alone is too lenient: it also accepts "1d", "0x1p3", "NaN" and "inf".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def to_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, ignoring surrounding whitespace."""
    # Very large values overflow to infinity. The modulo turns that into NaN and leaves finite values unchanged.
    return nanvl(
        _cast_if_matching(text, _DECIMAL_PATTERN, "double") % float("inf"), lit(None)
    )


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding whitespace."""
    return _cast_if_matching(text, _INTEGER_PATTERN, "long")


def clean_numeric(
    text: Column,
    replace: Mapping[str, str] | None = None,
    strip: str | None = None,
    extract: str | None = None,
) -> Column:
    """Replace literals, strip a pattern, extract a group (each optional, in that order), then parse a number."""
    if replace:
        text = replace_literals(text, replace)
    if strip:
        text = strip_pattern(text, strip)
    if extract:
        text = extract_pattern(text, extract)
    return to_number(text)


def first_integer(text: Column) -> Column:
    """Extract the first digit sequence as a double: ``50MP + 12MP`` gives 50 and ``10.8MP`` gives 10."""
    return clean_numeric(text, extract=r"(\d+)")


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern``, otherwise return null.

    The lambda ensures ``text`` is evaluated once. It also stops codegen from fusing a dozen parsed columns into
    one method too large for the JVM to JIT-compile, which would halve throughput.
    """
    wrapped = array(text.cast("string"))
    return get(
        transform(
            wrapped, lambda value: when(value.rlike(pattern), value.try_cast(data_type))
        ),
        0,
    )
