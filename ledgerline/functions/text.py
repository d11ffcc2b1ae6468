"""Text clean-up expressions used by the table rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay, so a value padded with a tab
    keeps it.  NULL stays NULL.
    """
    return F.trim(as_col(c), F.lit(" "))


def normalize_email(c: Column | str) -> Column:
    """Strip outer spaces, then lower-case; no validation."""
    return F.lower(trim_spaces(c))


def value_or_zero(c: Column | str) -> Column:
    """A NULL (absent) measure counts as zero."""
    return F.coalesce(as_col(c), F.lit(0))
