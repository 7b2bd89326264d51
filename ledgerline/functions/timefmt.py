"""Event-time column functions. Times are UTC throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# The only accepted trade time text: 'yyyy-MM-dd HH:mm:ss', nothing before or after.
TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TRADE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_trade_time(col: Column | str, strict: bool = False) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp.

    Anything else (a 'T' separator, fractions, doubled spaces, junk, empty text, an impossible
    date) gives NULL, so one bad row cannot stop a stream. With ``strict`` a bad text raises.
    Assumes the session time zone is UTC (see ``session.apply_session_defaults``).
    """
    c = F.col(col) if isinstance(col, str) else col
    if strict:
        return F.to_timestamp(c, TRADE_TIME_FORMAT)
    return F.when(c.rlike(TRADE_TIME_PATTERN), F.try_to_timestamp(c, F.lit(TRADE_TIME_FORMAT)))


def _in_range(ms: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def epoch_ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; NULL outside the years 1 to 9999."""
    return F.timestamp_millis(_in_range(F.col(col) if isinstance(col, str) else col))


def epoch_ms_to_date(col: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(_in_range(c) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_to_month(col: Column | str) -> Column:
    """UTC 'yyyy-MM' of epoch milliseconds."""
    return F.date_format(epoch_ms_to_date(col), "yyyy-MM")


def timestamp_to_epoch_ms(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)
