"""Date and time helpers as column expressions, with the zone as an explicit argument.

The shop's wall clock is UTC+08:00. Every helper computes in that zone whatever the session or
machine zone is: parsing appends the offset to the text, formatting shifts the epoch value and
formats a zone-free timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the shop's wall clock.
SHOP_ZONE = "+08:00"

MS_PER_DAY = 86_400_000


def _offset_ms(zone: str) -> int:
    sign = -1 if zone.startswith("-") else 1
    hours, minutes = zone.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp_ntz(ts_ms, zone: str = SHOP_ZONE) -> Column:
    """Epoch milliseconds → zone-free wall-clock timestamp at ``zone``, milliseconds cut off."""
    local_ms = _as_col(ts_ms) + F.lit(_offset_ms(zone))
    day = F.floor(local_ms / F.lit(MS_PER_DAY))
    seconds_of_day = F.floor(F.pmod(local_ms, F.lit(MS_PER_DAY)) / F.lit(1000))
    return (F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
            + F.make_dt_interval(secs=seconds_of_day.cast("decimal(18,6)")))


def date_time_to_ts(text, zone: str = SHOP_ZONE, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock text at ``zone`` → epoch ms; null for other forms or
    impossible dates (nothing is clamped)."""
    parsed = F.try_to_timestamp(F.concat(_as_col(text), F.lit(" " + zone)),
                                F.lit(pattern + " XXX"))
    return F.unix_millis(parsed)


def date_to_ts(text, zone: str = SHOP_ZONE) -> Column:
    """'yyyy-MM-dd' day text → epoch ms of its midnight at ``zone``; null when not such a day."""
    return date_time_to_ts(text, zone, pattern="yyyy-MM-dd")


def ts_to_date(ts_ms, zone: str = SHOP_ZONE) -> Column:
    """Epoch ms → 'yyyy-MM-dd' at ``zone``."""
    return F.date_format(local_timestamp_ntz(ts_ms, zone), "yyyy-MM-dd")


def ts_to_date_time(ts_ms, zone: str = SHOP_ZONE) -> Column:
    """Epoch ms → 'yyyy-MM-dd HH:mm:ss' at ``zone``."""
    return F.date_format(local_timestamp_ntz(ts_ms, zone), "yyyy-MM-dd HH:mm:ss")


def ts_to_partition(ts_ms, zone: str = SHOP_ZONE) -> Column:
    """Epoch ms → 'yyyyMMdd' day partition label at ``zone``."""
    return F.date_format(local_timestamp_ntz(ts_ms, zone), "yyyyMMdd")


def day_window(timestamp, zone: str = SHOP_ZONE) -> Column:
    """The local day at ``zone`` that holds a timestamp, as a window for grouping."""
    midnight = -_offset_ms(zone) % MS_PER_DAY // 1000
    return F.window(_as_col(timestamp), "1 day", startTime=f"{midnight} seconds")
