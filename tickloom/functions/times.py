"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_FIRST_MONDAY = 4 * DAY
_EPOCH_SECONDS_OF_YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)

# Regex fragments for an ISO-8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[-+]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a literal, or the current timestamp if it is ``None``."""
    return F.current_timestamp() if dt is None else F.lit(as_utc(dt))


def shift(time: ColumnLike, duration: timedelta) -> Column:
    """Shift ``time`` by exactly ``duration``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_time(
    time: ColumnLike, period: timedelta, origin: timedelta = timedelta(0)
) -> Column:
    """Floor ``time`` to the start of its period. Periods are aligned to the epoch plus ``origin``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros
        - F.pmod(epoch_micros - to_micros(origin), F.lit(to_micros(period)))
    )


def to_epoch_hour(time: ColumnLike) -> Column:
    """Return the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(time) / HOUR.total_seconds())


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of ``epoch_hour``, as numbered by ``to_epoch_hour``."""
    return F.timestamp_micros(epoch_hour * to_micros(HOUR))


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def week_start(time: ColumnLike) -> Column:
    """Truncate ``time`` to midnight UTC on the Monday of its week."""
    return floor_time(time, WEEK, _FIRST_MONDAY)


def month_start(time: ColumnLike) -> Column:
    """Truncate ``time`` to midnight UTC on the first day of its month."""
    return F.timestamp_micros(
        F.unix_date(F.trunc(utc_date(time), "month")).cast("long") * to_micros(DAY)
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def format_utc_time(time: ColumnLike) -> Column:
    """Format the UTC time of day, e.g. ``17:05:09``."""
    second = F.pmod(F.unix_seconds(time), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or return null outside the years 1 to 9999."""
    in_range = seconds.between(*_EPOCH_SECONDS_OF_YEARS_1_TO_9999)
    return F.when(
        in_range, F.timestamp_micros(F.rint(seconds * to_micros(SECOND)).cast("long"))
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no zone. Return null for any other text.

    A plain cast would also accept ``2024`` and ``12:00``, and would apply the session time zone.
    """
    prefix = _DATE + _HOUR_AND_MINUTE
    with_zone = (
        F.when(text.rlike(f"^{prefix}{_SECONDS}{_ZONE}$"), text)
        .when(text.rlike(f"^{prefix}{_SECONDS}$"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(f"^{prefix}{_ZONE}$"),
            F.regexp_replace(text, f"^{prefix}", "$0:00"),
        )
        .when(text.rlike(f"^{prefix}$"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(f"^{_DATE}$"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")
