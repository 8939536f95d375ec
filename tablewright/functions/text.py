"""String comparison policy.

Text in the applications compares like a case- and accent-insensitive database
collation: 'Mercedes-Benz' equals 'mercedes-benz' and 'Bjørn' equals 'bjorn',
but blanks and punctuation count ('nice ' differs from 'nice'). Spark expresses
this with the ICU collation ``UNICODE_CI_AI``; binary comparison stays the
default everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU collation: ignore case and accents, keep blanks and punctuation significant.
CI_AI = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


def ci_equals(c: Column | str, value: str | Column | None) -> Column:
    """Equality ignoring case and accents; a NULL on either side never matches."""
    other = value if isinstance(value, Column) else F.lit(value).cast("string")
    return ci(c) == ci(other)


def first_char_in(c: Column | str, letter: str) -> Column:
    """True when the first character equals ``letter`` ignoring case and accents.

    A leading blank is a character, so ' Brazil' does not start with 'B'.
    """
    return ci(F.substring(_col(c), 1, 1)) == ci(F.lit(letter))


def smallest_spelling(c: Column | str) -> Column:
    """Aggregate: the smallest binary spelling of a group of equal strings.

    Spark compares plain strings byte-wise in UTF-8, which is code-point order,
    so the result is stable whatever order the rows arrive in.
    """
    return F.min(_col(c))
