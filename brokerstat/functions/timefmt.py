"""Time slots, lookbacks and epoch strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 60

# Units a lookback such as ``-5minutes`` may use, in seconds.
LOOKBACK_UNITS = {"min": 60, "minutes": 60, "h": 3600, "hours": 3600, "d": 86400, "days": 86400}
LOOKBACK_PATTERN = r"^-([0-9]+)(min|minutes|h|hours|d|days)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_of(epoch="epoch", seconds: int = SLOT_SECONDS) -> Column:
    """The epoch floored to a multiple of ``seconds`` (floor, also below zero)."""
    e = _col(epoch)
    return e - F.pmod(e, F.lit(seconds))


def slot_range_filter(start: int, end: int, epoch="epoch", seconds: int = SLOT_SECONDS) -> Column:
    """``start <= slot(epoch) <= end``, written so Parquet can skip row groups.

    The exact slot test is kept; the implied bounds on the raw epoch column are
    added beside it because only bare-column comparisons reach the scan.
    """
    e = _col(epoch)
    lo = -(-start // seconds) * seconds
    hi = (end // seconds) * seconds + seconds - 1
    return (e >= F.lit(lo)) & (e <= F.lit(hi)) & slot_of(e, seconds).between(start, end)


def parse_lookback(text: str) -> int:
    """Seconds in a relative start such as ``-5minutes``, ``-1h`` or ``-2days``."""
    m = re.match(LOOKBACK_PATTERN, text or "")
    if not m or int(m.group(1)) <= 0:
        raise ValueError(f"bad lookback {text!r}")
    return int(m.group(1)) * LOOKBACK_UNITS[m.group(2)]


def lookback_seconds(column="lookback") -> Column:
    """Column version of :func:`parse_lookback`; null when the text is invalid."""
    c = _col(column)
    n = F.regexp_extract(c, LOOKBACK_PATTERN, 1)
    unit = F.regexp_extract(c, LOOKBACK_PATTERN, 2)
    mult = F.when(unit.isin("min", "minutes"), 60).when(unit.isin("h", "hours"), 3600) \
        .when(unit.isin("d", "days"), 86400)
    value = F.try_multiply(n.try_cast("long"), mult.cast("long"))
    return F.when(c.rlike(LOOKBACK_PATTERN) & (value > 0), value)


def utc_day(epoch="epoch") -> Column:
    """The UTC calendar date of an epoch, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(86400)).cast("int"))


def utc_hour(epoch="epoch") -> Column:
    """The UTC hour of day (0-23) of an epoch, whatever the session time zone."""
    return (F.pmod(_col(epoch), F.lit(86400)) / F.lit(3600)).cast("int")


def epoch_seconds_rounded(ts="ts") -> Column:
    """A timestamp as whole epoch seconds, rounded half up (not truncated)."""
    shifted = F.unix_micros(_col(ts)) + F.lit(500000)
    return ((shifted - F.pmod(shifted, F.lit(1000000))) / F.lit(1000000)).cast("long")


def epoch_string(ts="ts") -> Column:
    """A timestamp as a decimal string of rounded whole epoch seconds."""
    return epoch_seconds_rounded(ts).cast("string")
