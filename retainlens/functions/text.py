"""Text column expressions: label normalization, member codes and report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from codes and labels: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def normalize_code(col: Column | str) -> Column:
    """Member code as printed: surrounding white space removed, upper case."""
    return F.upper(strip_space(col))


def normalize_label(col: Column | str) -> Column:
    """Category label compared case- and space-insensitively: trimmed, lower case."""
    return F.lower(strip_space(col))


def member_code_from_key(col: Column | str, width: int = 6) -> Column:
    """``M`` plus the key zero-padded to ``width`` digits; longer keys are never cut."""
    return F.format_string(f"M%0{width}d", _col(col).cast("long"))


def format_count(col: Column | str) -> Column:
    """Whole number with comma thousands separators, rounded half to even (1712.5 -> 1,712)."""
    return F.format_number(_col(col).cast("double"), 0)


def format_percent(col: Column | str, decimals: int = 1) -> Column:
    """Fraction as a percent with ``decimals`` places and a ``%`` sign (0.41666 -> 41.7%)."""
    return F.concat(F.format_number(_col(col).cast("double") * F.lit(100.0), decimals), F.lit("%"))
