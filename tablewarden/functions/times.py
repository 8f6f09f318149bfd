"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``datetime`` is interpreted as UTC, not system local time."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def to_local_timestamp(timestamp: str, zone: str = "UTC") -> Column:
    """Convert ``timestamp`` to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_ntz = F.expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return (
        utc_ntz
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)
    )


def to_local_date(timestamp: str, zone: str = "UTC") -> Column:
    return to_local_timestamp(timestamp, zone).cast("date")


def week_start(timestamp: str, zone: str = "UTC") -> Column:
    """Return the Monday on or before the local date."""
    return F.date_sub(F.next_day(to_local_date(timestamp, zone), "Monday"), 7)
