"""Date and time arithmetic on epoch values, in UTC or an explicit time zone, never the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Messages that arrive in the same slot are treated as simultaneous. This is also the jobs' trigger interval.
SLOT_S = 3
SLOT_US = SLOT_S * SECOND_US

# Maximum time range that a task sorts for a single key.
BLOCK_MS = 10 * MINUTE_MS
BLOCK_US = 10 * MINUTE_US


def floor_to(time_expr: str, width: int | str) -> Column:
    """Round ``time_expr`` down to the start of its epoch-aligned bucket of size ``width``."""
    return F.expr(f"({time_expr}) - pmod({time_expr}, {width})")


def floor_div(time_expr: str, width: int) -> Column:
    """Return the index of the ``width``-sized bucket containing ``time_expr``, including for pre-epoch times."""
    return F.expr(f"(({time_expr}) - pmod({time_expr}, {width})) div {width}")


def in_time_ranges(time_expr: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether ``time_expr`` falls within any of the inclusive ranges."""
    return F.expr(
        " OR ".join(
            [
                "false",
                *(
                    f"({time_expr} >= {start} AND {time_expr} <= {end})"
                    for start, end in ranges
                ),
            ]
        )
    )


def to_local_micros(time_expr: str, time_zone: str) -> Column:
    """Shift epoch microseconds so that their UTC date and time match the local time in ``time_zone``."""
    return F.unix_micros(
        F.from_utc_timestamp(F.timestamp_micros(F.expr(time_expr)), time_zone)
    )


def millis_to_date(time_expr: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(time_expr, DAY_MS))


def micros_to_date(time_expr: str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(time_expr, DAY_US))


def format_hour(hour: str) -> Column:
    """Format an hour of the day as a zero-padded string, ``00`` to ``23``."""
    return F.expr(f"lpad(CAST({hour} AS STRING), 2, '0')")


def real_date(text: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return F.expr(
        rf"IF({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS DATE), NULL)"
    )


def real_time_millis(text: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` UTC timestamp to epoch milliseconds; return null if invalid."""
    return F.expr(
        rf"IF({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z',"
        f" unix_millis(try_cast(concat({text}, 'Z') AS TIMESTAMP_LTZ)), NULL)"
    )


def age_on(birth_date: str, as_of_date: str) -> Column:
    """Return the age in 365-day years, truncated toward zero, or 0 if the birth date is missing or invalid."""
    days = F.datediff(as_of_date, real_date(birth_date))
    return F.coalesce(F.call_function("div", days, F.lit(365)), F.lit(0)).cast("int")


def parse_utc_micros(timestamp: str) -> int:
    """Parse an ISO timestamp to epoch microseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(timestamp)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // timedelta(microseconds=1)
