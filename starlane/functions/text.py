"""Text helpers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space, keeping case and inner spacing."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def as_int_code(c) -> Column:
    """Trimmed code text read as an integer; null when it is not one."""
    return F.when(strip(c).rlike(r"^[+-]?[0-9]+$"), strip(c).try_cast("int"))

