"""Column expressions: parsing dirty text, trimming and zero defaults."""

from .parse import is_unreadable, strip_padding, to_day, to_double, to_int
from .text import normalize_email, trim_spaces, value_or_zero

__all__ = [
    "is_unreadable", "normalize_email", "strip_padding", "to_day", "to_double",
    "to_int", "trim_spaces", "value_or_zero",
]
