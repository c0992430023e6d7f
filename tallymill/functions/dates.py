"""Parse and filter ISO date strings, and format calendar period labels."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, quarter, substring, when

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_LENGTHS = {"year": 4, "month": 7, "day": 10}


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading ISO date in ``text``, ignoring any suffix. Return null if there is none."""
    return parse_day(substring(text, 1, _ISO_LENGTHS["day"]))


def format_date(value: Column, grain: str) -> Column:
    """Format a date or date-prefixed string as ``2023``, ``Q1 2023``, ``2023-03`` or ``2023-03-31``.

    ``grain`` is ``year``, ``quarter``, ``month`` or ``day``. The result is independent of the session time zone.
    """
    parsed_date = parse_date_prefix(value.cast("string"))
    if grain == "quarter":
        return concat(
            lit("Q"), quarter(parsed_date), lit(" "), format_date(value, "year")
        )
    return substring(parsed_date.cast("string"), 1, _ISO_LENGTHS[grain])


def is_date_after(text: Column, cutoff_date: datetime.date) -> Column:
    """Check whether ``text`` starts with a date strictly after ``cutoff_date``.

    ISO dates sort lexicographically, so the string comparison is redundant, but it enables predicate pushdown.
    """
    return (text > cutoff_date.isoformat()) & (parse_date_prefix(text) > cutoff_date)


def is_date_between(
    text: Column, start_date: datetime.date, end_date: datetime.date
) -> Column:
    """Check whether ``text`` starts with a date between ``start_date`` and ``end_date``, inclusive."""
    in_text_range = (text >= start_date.isoformat()) & (
        text < (end_date + datetime.timedelta(days=1)).isoformat()
    )
    return in_text_range & parse_date_prefix(text).isNotNull()
