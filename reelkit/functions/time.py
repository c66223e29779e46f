"""Epoch-second helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Day labels are written year_month_day, e.g. 1970_01_02.
DAY_FORMAT = "yyyy_MM_dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-seconds value; -1 is day -1."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def day_label(ts_or_day: Column | str, *, is_day: bool = False) -> Column:
    """The UTC calendar day as ``yyyy_MM_dd``.

    A ``DateType`` is formatted without time-zone conversion, so the label is the
    same in every session time zone.
    """
    day = _col(ts_or_day) if is_day else epoch_day(ts_or_day)
    return F.date_format(F.date_from_unix_date(day), DAY_FORMAT)

