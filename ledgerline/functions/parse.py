"""Reading raw text cells as numbers and dates.

Raw retail extracts keep every number and date as the text the source file
held, and that text is dirty: padded with spaces and tabs, written with a
decimal comma, ``abc``, ``n/a``, day-first dates, impossible dates.  These
expressions read the well-formed shapes and give NULL for everything else.
They are plain Spark SQL expressions (regular expressions plus ``try_cast``),
so they run inside whole-stage code generation and never fail a job on bad
input, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col

# Characters ignored around a number: spaces and tabs.
NUMBER_PADDING = " \t"
# Plain decimal or exponent notation, optionally signed, or one of the
# special values read as IEEE values: NaN and (signed) Infinity.
NUMBER_PATTERN = (r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                  r"|NaN|[+-]?Infinity)\z")
# The date part: yyyy-M-d with one- or two-digit month and day.  It may be
# followed by a space or 'T' and anything (a time part).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strip_padding(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(as_col(c), F.lit(NUMBER_PADDING))


def to_double(c: Column | str) -> Column:
    """Number text as DOUBLE; NaN and Infinity are kept, other text is NULL.

    One anchored regular expression decides readability; the cast itself
    never fails.  Values that are already numeric are cast directly.
    """
    text = strip_padding(as_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Number text as INT, dropping any fraction toward zero.

    ``'3.7'`` gives 3 and ``'-1.5'`` gives -1.  Values that do not fit an INT,
    NaN and Infinity give NULL.
    """
    return to_double(c).try_cast("int")


def to_day(c: Column | str) -> Column:
    """Date text as DATE.

    Accepts ``yyyy-M-d`` (one- or two-digit month and day) with surrounding
    spaces and an optional time part after a space or ``T``.  Impossible
    dates, day-first dates and other text give NULL.
    """
    text = F.trim(as_col(c).cast("string"), F.lit(" "))
    head = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast("date"))


def is_unreadable(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL raw cell reads as NULL."""
    return as_col(raw).isNotNull() & parsed.isNull()
