"""Column expressions for ISO 8601 times as the click clients send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, 'T' or space, clock, optional fraction, then Z, +HH:MM, +HHMM or nothing (UTC)
ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
)


def iso_epoch_seconds(text: Column) -> Column:
    """UTC epoch seconds, rounded down, of an ISO 8601 time; null when unreadable.

    The fraction is dropped: offsets are whole minutes, so the integral local
    second minus the offset is already the floor. Impossible dates (month 13,
    30 February, hour 24) give null through ``try_make_timestamp``.
    """
    # Only the zone's place varies; texts that don't match are sorted out below.
    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    zone = F.regexp_extract(text, ISO_TIME_PATTERN, 8)
    zone_digits = F.replace(zone, F.lit(":"), F.lit(""))
    offset = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        (F.when(F.substring(zone_digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
        * (F.substring(zone_digits, 2, 2).try_cast("int") * 3600
           + F.substring(zone_digits, 4, 2).try_cast("int") * 60)
    )
    zone_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone_digits, 2, 2).try_cast("int") <= 23)
        & (F.substring(zone_digits, 4, 2).try_cast("int") <= 59)
    )
    second = part(18)
    local = F.try_make_timestamp(part(1, 4), part(6), part(9), part(12), part(15), second.cast("decimal(8,6)"), F.lit("UTC"))
    ok = text.rlike(ISO_TIME_PATTERN) & (second < 60) & zone_ok
    return F.when(ok, F.unix_seconds(local) - offset.cast("bigint"))
