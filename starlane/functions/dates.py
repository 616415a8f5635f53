"""Date encodings of the arrival records as native column expressions.

SAS dates count days since 1960-01-01. The warehouse keys its calendar on the
epoch second of the arrival day's midnight in UTC. Every conversion here is
plain integer and date arithmetic, so results do not depend on the session
time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from the SAS origin (1960-01-01) to the Unix epoch (1970-01-01).
SAS_EPOCH_OFFSET_DAYS = 3653
SECONDS_PER_DAY = 86400
SAS_ORIGIN = _dt.date(1960, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_int(c, kind: str = "int") -> Column:
    """Double to integer, truncating toward zero; null (or NaN) stays null."""
    return _col(c).try_cast(kind)


def sas_day_to_date(c) -> Column:
    """Days since 1960-01-01 (truncated toward zero) to a DATE."""
    return F.date_add(F.lit(SAS_ORIGIN), truncate_int(c))


def sas_day_to_epoch(c) -> Column:
    """Days since 1960-01-01 to the epoch second of that day's UTC midnight."""
    days = truncate_int(c, "bigint")
    return ((days - F.lit(SAS_EPOCH_OFFSET_DAYS)) * F.lit(SECONDS_PER_DAY)).cast("bigint")


def epoch_to_date(c) -> Column:
    """Epoch second to the UTC calendar date it falls on."""
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_to_timestamp(c) -> Column:
    """Epoch second to a timestamp (rendered in the session time zone); null stays null."""
    return F.timestamp_seconds(_col(c))


def iso_weekday(date_col) -> Column:
    """Day of the week, Monday 1 to Sunday 7."""
    return F.weekday(_col(date_col)) + F.lit(1)


def parse_compact_date(c, pattern: str) -> Column:
    """Strictly parse eight-digit text (``yyyyMMdd`` or ``MMddyyyy``) to a DATE.

    Anything that is not exactly eight digits forming a real calendar date,
    such as ``D/S``, ``00000000`` or ``02302016``, gives null.
    """
    text = _col(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, pattern))


def file_date(c="dtadfile") -> Column:
    """Date a record was added to the file (``yyyyMMdd`` text)."""
    return parse_compact_date(c, "yyyyMMdd")


def admitted_until(c="dtaddto") -> Column:
    """Date a traveller is admitted until (``MMddyyyy`` text)."""
    return parse_compact_date(c, "MMddyyyy")
