"""Column expressions shared by every model: text cleaning, lenient
parsing, hash keys, calendar attributes and the vitals rules."""

from wardline.functions.text import WHITESPACE, clean, clean_lower, clean_upper, or_unknown
from wardline.functions.parse import (
    parse_clean_int,
    parse_decimal,
    parse_digits,
    parse_int,
    parse_iso_instant,
    parse_ymd_date,
    utc_date,
)
from wardline.functions.keys import md5_key, natural_key, position_key, with_position
from wardline.functions.calendar import calendar_columns, month_start
from wardline.functions.vitals import (
    alert_rule,
    condition_flags,
    risk_score,
)

__all__ = [
    "WHITESPACE",
    "alert_rule",
    "calendar_columns",
    "clean",
    "clean_lower",
    "clean_upper",
    "condition_flags",
    "md5_key",
    "month_start",
    "natural_key",
    "or_unknown",
    "parse_clean_int",
    "parse_decimal",
    "parse_digits",
    "parse_int",
    "parse_iso_instant",
    "parse_ymd_date",
    "position_key",
    "risk_score",
    "utc_date",
    "with_position",
]
