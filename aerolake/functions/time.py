"""Time parsing and calendar parts.

Readings carry two times: ``datetime_utc`` (an instant) and ``datetime_local``,
an ISO-8601 string with the site's UTC offset such as
``2024-11-03T01:00:00-05:00``. Two readings of the local string are offered:

* ``wall``    - the wall clock as written, offset ignored (``TIMESTAMP_NTZ``);
  local days and hours then follow the site's own calendar.
* ``instant`` - the instant the string denotes, offset applied; days and hours
  then follow UTC, so ``2024-06-02T01:00:00+02:00`` falls on June 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIME_MODES = ("wall", "instant")


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 string -> TIMESTAMP; NULL when empty, not a valid time or without a date."""
    c = F.col(col) if isinstance(col, str) else col
    # A time of day alone would otherwise be taken as today's.
    return F.when(c.rlike(r"^\s*[+-]?\d{4,}"), c.try_cast("timestamp"))


def wall_clock(col: Column | str) -> Column:
    """ISO-8601 local string -> TIMESTAMP_NTZ of its wall clock (offset ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def local_time(col: Column | str, mode: str = "wall") -> Column:
    """The local string as a wall clock (``wall``) or as the UTC wall clock of its instant (``instant``).

    Both come back as ``TIMESTAMP_NTZ`` so calendar parts can be taken the same
    way; in ``instant`` mode the NTZ value is the instant's UTC clock reading.
    """
    if mode not in LOCAL_TIME_MODES:
        raise ValueError(f"local_time must be one of {LOCAL_TIME_MODES}, got {mode!r}")
    if mode == "wall":
        return wall_clock(col)
    # The session zone is UTC, so casting the instant to NTZ yields its UTC clock.
    return iso_instant(col).cast("timestamp_ntz")


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC (the session zone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Calendar parts of a wall-clock timestamp.

    ``day_of_week`` runs from Sunday 1 to Saturday 7 and ``week_of_year`` is the
    ISO-8601 week. ``is_weekend`` flags Saturday and Sunday, ``is_rush_hour``
    hours 7-9 and 17-19, and ``season`` is 1 for December to February, 2 for
    March to May, 3 for June to August and 4 otherwise (NULL months included).
    """
    month = F.month(ts)
    hour = F.hour(ts)
    dow = F.dayofweek(ts)
    return {
        "year": F.year(ts),
        "month": month,
        "day": F.dayofmonth(ts),
        "hour": hour,
        "day_of_week": dow,
        "week_of_year": F.weekofyear(ts),
        "is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)),
        "is_rush_hour": F.when(hour.isin(7, 8, 9, 17, 18, 19), F.lit(1)).otherwise(F.lit(0)),
        "season": (F.when(month.isin(12, 1, 2), F.lit(1))
                   .when(month.isin(3, 4, 5), F.lit(2))
                   .when(month.isin(6, 7, 8), F.lit(3))
                   .otherwise(F.lit(4))),
    }


def cyclic(part: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*part/period``; NULL parts give NULL."""
    angle = F.lit(2.0 * math.pi) * part.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
