"""Seeded, partition-independent pseudo-random numbers from member ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(prefix: str, col: Column | str) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5(prefix + value) over 2^32.

    The same value always maps to the same number, whatever the partitioning, so
    splits and holdouts built from it are reproducible on any cluster.
    """
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(F.lit(prefix), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
