"""Text normalisation.

``clean`` strips leading and trailing white space and turns empty text
into NULL. Spark's plain ``trim`` removes only the space character, but
the extracts pad values with tabs and no-break spaces, so the trim set is
the full Unicode White_Space property.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: U+0009-U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim Unicode white space on both ends; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    return F.lower(clean(c))


def clean_upper(c: Column | str) -> Column:
    return F.upper(clean(c))


def or_unknown(c: Column) -> Column:
    """NULL becomes the literal ``'unknown'``."""
    return F.coalesce(c, F.lit("unknown"))
