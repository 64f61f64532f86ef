"""Strict RFC 3339 dates and times. Spark's built-in casts are far more lenient than the standard."""

from __future__ import annotations

from sluiceway.functions.sql import literal

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_FULL_DATE = rf"\A{_DATE}\z"
_DATE_TIME = (
    rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})\z"
)
_SUB_MILLISECOND = r"\.[0-9]{3}0*[1-9]"


def is_date(text: str) -> str:
    """Check whether ``text`` is a valid calendar date in ``YYYY-MM-DD`` format."""
    return (
        f"({text} RLIKE {literal(_FULL_DATE)} AND try_cast({text} AS date) IS NOT NULL)"
    )


def is_date_time(text: str) -> str:
    """Check whether ``text`` is a full date-time with a time zone offset."""
    return f"({parse_date_time(text)} IS NOT NULL)"


def parse_date_time(text: str) -> str:
    """Parse ``text`` into a timestamp truncated to microseconds, or return NULL if invalid.

    The offset is applied manually because it can be up to 23:59, outside Spark's supported range.
    """
    local_time = f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS timestamp)"
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    timestamp = f"if(endswith({text}, 'Z'), try_cast({text} AS timestamp), {local_time} - {offset})"
    return f"if({text} RLIKE {literal(_DATE_TIME)}, {timestamp}, NULL)"


def floor_epoch_millis(text: str) -> str:
    """Convert the date-time ``text`` to epoch milliseconds, rounding down; NULL if invalid."""
    return f"unix_millis({parse_date_time(text)})"


def ceil_epoch_millis(text: str) -> str:
    """Round the date-time ``text`` up to epoch milliseconds, using all its fractional digits."""
    has_sub_millis = f"{text} RLIKE {literal(_SUB_MILLISECOND)}"
    return f"{floor_epoch_millis(text)} + int({has_sub_millis})"


def format_date_time(timestamp: str) -> str:
    """Format a timestamp as an RFC 3339 string with microsecond precision."""
    pattern = literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return f"date_format({timestamp}, {pattern})"


def epoch_millis_to_date(epoch_millis: str) -> str:
    """Convert epoch milliseconds to a date."""
    return f"to_date(timestamp_millis({epoch_millis}))"
