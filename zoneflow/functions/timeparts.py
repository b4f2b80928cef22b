"""Event time: epoch milliseconds to a whole-second timestamp, and its parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a no-zone timestamp in whole seconds.

    The milliseconds are divided by 1000 with truncation toward zero (``div``),
    so 1609459200999 gives 2021-01-01 00:00:00 and -1500 gives
    1969-12-31 23:59:59. No session time zone is involved.
    """
    ms = F.col(c) if isinstance(c, str) else c
    seconds = F.call_function("div", ms, F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def time_parts(start_time: str | Column, weekday_is_week: bool = True) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and 'weekday'.

    The published time dimension stores the ISO week number again under
    ``weekday``; ``weekday_is_week=False`` gives the day of the week instead,
    0 for Sunday.
    """
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    weekday = F.weekofyear(t) if weekday_is_week else (F.dayofweek(t) - 1)
    return [F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
            F.weekofyear(t).alias("week"), F.month(t).alias("month"),
            F.year(t).alias("year"), weekday.cast("int").alias("weekday")]
