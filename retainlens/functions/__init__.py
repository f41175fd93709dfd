"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from retainlens.functions.numeric import clip, round_half_even, safe_divide
from retainlens.functions.text import (
    format_count,
    format_percent,
    member_code_from_key,
    normalize_code,
    normalize_label,
    strip_space,
)
from retainlens.functions.hashing import unit_hash

__all__ = [
    "clip", "round_half_even", "safe_divide", "format_count", "format_percent",
    "member_code_from_key", "normalize_code", "normalize_label", "strip_space", "unit_hash",
]
