"""Lenient conversion of raw text to typed values.

Raw zones hold text only. A value that does not parse becomes NULL and the row
is kept; Spark's ANSI casts would raise instead, so every conversion checks the
text's shape first and then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, as trimmed around numerals.
WHITE_SPACE = " \t\n\r\f\u000b"

# A decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer numeral: optional sign and digits.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"
# An ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The leading run of non-white-space characters.
LEADING_TOKEN = r"^\S*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def lenient_float(c: str | Column) -> Column:
    """Text to a 32-bit float when, trimmed, it is a decimal numeral; else NULL.

    '9.9999999' rounds to the float 10.0; '$9.50', '1,234.00', '' and 'null'
    give NULL.
    """
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("float"))


def lenient_bigint(c: str | Column) -> Column:
    """Text to a 64-bit integer when, trimmed, it is an integer numeral in range."""
    t = trim_space(c)
    return F.when(t.rlike(INTEGER_NUMERAL), t.try_cast("bigint"))


def lenient_date(c: str | Column) -> Column:
    """Text in YYYY-MM-DD form to a date; anything else (or an impossible date) is NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def leading_token(c: str | Column) -> Column:
    """The longest prefix without white space: '4.6 out of 5 stars' gives '4.6'.

    '' for a value that starts with a space; NULL stays NULL.
    """
    return F.regexp_extract(_col(c), LEADING_TOKEN, 0)
