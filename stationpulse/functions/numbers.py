"""Reading the feed's numbers.

The feed sends every count and coordinate as text, and the text can be
``"None"``, empty, padded (``" 7"``), fractional (``"1.5"``), negative or use a
decimal comma. A value is usable only when, trimmed of white space, it is a
plain decimal numeral; everything else reads as null. ANSI casts would raise
on bad text, so the text is matched first and only matching text is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; white space around is allowed.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
# Optional sign and digits only: an integer numeral.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a usable finite decimal number (null stays null)."""
    return F.when(_col(c).isNotNull(), decimal_value(c).isNotNull())


def decimal_value(c: Column | str) -> Column:
    """The double value of decimal text, or null when the text is unusable.
    The extract is '' exactly when the text does not match, since a match always
    holds a digit, and '' casts to null. A numeral beyond the range of a double
    is unusable too."""
    value = F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integer_value(c: Column | str) -> Column:
    """The bigint value of an integer numeral (``'12'``, ``' 7'``, ``'-1'``);
    null for fractions such as ``'3.0'``, for ``'None'``, ``''`` and null."""
    found = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    return F.when(found != F.lit(""), found.try_cast("bigint"))
