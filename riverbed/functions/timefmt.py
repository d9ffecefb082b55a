"""Epoch and wall-clock conversions.

Payload times are local wall-clock text in UTC+8; instants are kept as
``TIMESTAMP`` in a UTC session, or as epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LOCAL_OFFSET = "+08:00"          # the wall clock of the payload texts
LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"
WALL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WALL_TEXT_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def epoch_ms_to_wall_text(ms: Column, fmt: str = WALL_FORMAT,
                          offset: str = LOCAL_OFFSET) -> Column:
    """Epoch milliseconds rendered as wall-clock text at ``offset``."""
    return F.date_format(F.from_utc_timestamp(F.timestamp_millis(ms), offset), fmt)


def wall_text_to_epoch_ms(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` wall text at ``offset`` to epoch ms."""
    parsed = F.try_to_timestamp(text, F.lit(WALL_FORMAT))
    ok = F.coalesce(text.rlike(WALL_TEXT), F.lit(False))
    return F.when(ok, F.unix_millis(F.to_utc_timestamp(parsed, offset)))


def wall_text_to_instant(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` wall text to a timestamp; null if not a real time."""
    ok = F.coalesce(text.rlike(WALL_TEXT_FRACTION), F.lit(False))
    return F.when(ok, F.to_utc_timestamp(text.try_cast("timestamp"), offset))


def local_date(ts: Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar date of an instant on the wall clock ``offset_ms`` ahead of UTC.

    Pure epoch arithmetic, so it does not depend on the session time zone.
    """
    return F.date_from_unix_date(F.floor((F.unix_millis(ts) + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int"))


def next_local_midnight_ms(ms: Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """First local midnight strictly after ``ms`` (epoch ms)."""
    return ms - F.pmod(ms + F.lit(offset_ms), F.lit(DAY_MS)) + F.lit(DAY_MS)


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def partition_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Zero-padded day, hour and minute texts of an instant (session zone)."""
    return (F.date_format(ts, "yyyy-MM-dd"), F.date_format(ts, "HH"),
            F.date_format(ts, "mm"))
