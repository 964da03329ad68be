"""Typing of delivered text cells and normal forms of free-text names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits, optional fraction and exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Text that stands for a missing cell once trimmed; NULL is missing as well.
MISSING_TOKENS = ("..", "")

# White space for name normal forms: Java's \s plus Unicode separators (non-breaking space).
NAME_SPACE = r"[\s\p{Z}]+"


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(cell: Column | str) -> Column:
    """DOUBLE of a cell whose trimmed text is a decimal literal; NULL for anything else.

    '..', empty text, NULL, 'n/a', 'NaN' and stray header text all become NULL.
    """
    c = F.col(cell) if isinstance(cell, str) else cell
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_LITERAL), t.cast("double"))


def is_missing_text(cell: Column | str) -> Column:
    """True when the cell is NULL, empty or '..' after trimming."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return c.isNull() | trimmed(c).isin(*MISSING_TOKENS)


def normalize_name(name: Column | str) -> Column:
    """Collapse white space runs (with non-breaking space) to one space, trim, lower-case."""
    c = F.col(name) if isinstance(name, str) else name
    collapsed = F.regexp_replace(c, NAME_SPACE, " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def normalize_code(code: Column | str) -> Column:
    """Economy code as a key: surrounding white space removed, upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(trimmed(c))
