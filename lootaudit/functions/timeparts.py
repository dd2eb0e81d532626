"""Wall-clock parts of ``TIMESTAMP_NTZ`` values.

Payment and draw times are stored without a zone.  These helpers read hours,
days and months off the stored wall-clock value and return NTZ timestamps or
dates, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_date(ts) -> Column:
    return _c(ts).cast("date")


def wall_clock_hour(ts) -> Column:
    return F.hour(_c(ts)).cast("bigint")


def month_start(ts) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_c(ts).cast("date"), "month")


def hour_start(ts) -> Column:
    """The wall-clock hour a timestamp falls in, as ``TIMESTAMP_NTZ``."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Built from the date and the clock fields, so differences of these values
    are wall-clock durations and no session time zone (or its daylight-saving
    gaps) enters them.
    """
    t = _c(ts)
    seconds = F.date_part(F.lit("SECOND"), t)  # seconds with microsecond fraction
    return (
        F.unix_date(t.cast("date")).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (seconds * 1_000_000).cast("bigint")
    )
