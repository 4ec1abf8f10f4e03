"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400
START_OF_2100 = 4_102_444_800


def is_valid_epoch(epoch_seconds: str) -> str:
    """Check that epoch seconds fall in 1970-2099, ruling out negative and millisecond values."""
    return f"({epoch_seconds} >= 0 AND {epoch_seconds} < {START_OF_2100})"


def utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date, or null if they fail :func:`is_valid_epoch`."""
    days = f"CAST({epoch_seconds} DIV {SECONDS_PER_DAY} AS INT)"
    return f"IF({is_valid_epoch(epoch_seconds)}, date_from_unix_date({days}), NULL)"


def utc_timestamp(epoch_seconds: str) -> str:
    """Convert epoch seconds, which must pass :func:`is_valid_epoch`, to a UTC ``TIMESTAMP_NTZ``."""
    return f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def hour_start(timestamp_ntz: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would use the session time zone."""
    midnight = f"CAST(CAST({timestamp_ntz} AS DATE) AS TIMESTAMP_NTZ)"
    return f"timestampadd(HOUR, hour({timestamp_ntz}), {midnight})"
