"""Lenient parsers: each gives NULL instead of failing on bad text.

Spark's own casts are looser than the warehouse rules (a cast to date
accepts ``'2020'`` and a cast to double accepts ``'1d'`` and ``'NaN'``),
so every parser first checks the whole text against a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import _col, clean

# \z is the very end of the text; $ would also match before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# ISO-8601 instant with an explicit offset, e.g. 2026-01-01T07:05:00.072000+00:00
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000


def parse_int(c: Column | str) -> Column:
    """clean(text) as an optional sign and decimal digits, as bigint."""
    return parse_clean_int(clean(c))


def parse_clean_int(s: Column | str) -> Column:
    """Already-cleaned text as an optional sign and decimal digits, as bigint."""
    s = _col(s)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def parse_digits(c: Column | str, to: str = "int") -> Column:
    """Text made only of decimal digits, as ``to``; anything else is NULL."""
    s = _col(c)
    return F.when(s.rlike(DIGITS_TEXT), s.try_cast(to))


def parse_decimal(c: Column | str) -> Column:
    """The whole text as a decimal number (no separators, no NaN), as double."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_ymd_date(c: Column | str) -> Column:
    """Whole text ``Y-M-D`` with a 4-digit year that is a real date."""
    s = _col(c)
    return F.when(s.rlike(YMD_TEXT), s.try_cast("date"))


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 text carrying an offset, as the UTC instant."""
    s = _col(c)
    return F.when(s.rlike(ISO_INSTANT_TEXT), s.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    The remainder goes first: the division is then exact for any timestamp.
    """
    micros, day = F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
