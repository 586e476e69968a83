"""Date and timestamp helpers, all independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
DEFAULT_ZONE = "UTC"

# English month and weekday names, in calendar order.
MONTHS = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
WEEKDAYS = "MONDAY TUESDAY WEDNESDAY THURSDAY FRIDAY SATURDAY SUNDAY".split()


@dataclass(frozen=True)
class DateRange:
    """A range of dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The range ends on {self.end}, before its start on {self.start}"
            )

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        return DateRange(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )

    def covers(self, column: str) -> Column:
        return F.col(column).between(self.start, self.end)


def days_around(dates: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Expand each date by ``before`` days back and ``after`` days forward, and return the sorted distinct dates."""
    return sorted(
        {
            window_day
            for day in dates
            for window_day in DateRange(day, day).widened(before, after)
        }
    )


def distinct_dates(df: DataFrame, column: Column | str) -> list[date]:
    """Collect the sorted distinct non-null dates. The result size is bounded by the date span, not the row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def now() -> Column:
    """Return the current timestamp as a literal, so that all rows of a job get the same load time."""
    return F.lit(datetime.now(UTC))


def today_in(zone: str = DEFAULT_ZONE) -> date:
    return datetime.now(ZoneInfo(zone)).date()


def time_bucket(timestamp: Column | str, seconds: int, offset: int = 0) -> Column:
    """Return the timestamp's bucket index, for buckets of ``seconds`` starting ``offset`` seconds after the epoch."""
    return F.floor((F.unix_seconds(timestamp) - offset) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the local date in ``zone``, using the UTC offset in effect at that timestamp."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def _name_pattern(names: list[str]) -> str:
    return "|".join(f"{name}|{name[:3]}" for name in names)


_ZONE = r"(?<zone>Z|GMT|UTC|(?<sign>[+-])(?<zh>[01][0-9]|2[0-3]):?(?<zm>[0-5][0-9]))"
_YEAR = r"(?<year>(?!0000)[0-9]{4})"
_RFC_2822_PATTERN = (
    rf"(?:(?:{_name_pattern(WEEKDAYS)}), +)?(?<day>[0-9][0-9]?) +(?<month>{_name_pattern(MONTHS)}) +{_YEAR}"
    rf" +(?<hour>[0-9][0-9]?):(?<minute>[0-5][0-9])(?::(?<second>[0-5][0-9]))?(?: +{_ZONE})?"
)
_ISO_8601_PATTERN = (
    rf"{_YEAR}-(?<month>[0-9][0-9])-(?<day>[0-9][0-9])"
    rf"T(?<hour>[0-9][0-9]):(?<minute>[0-5][0-9]):(?<second>[0-5][0-9]){_ZONE}?"
)
# The leading zeros make missing seconds and UTC offsets parse as 0.
_FIELDS_REPLACEMENT = "${year} ${month} ${day} ${hour} ${minute} 0${second} ${sign}0${zh} ${sign}0${zm} ${zone}"


def parse_publication_timestamp(
    pub_date: Column | str, zone: str = DEFAULT_ZONE
) -> Column:
    """Parse a feed's publication date into a timestamp, or null if the format is unknown or the date is invalid.

    Supports RFC 2822 (``Mon, 11 Mar 2024 09:05:00 +0300``, with optional weekday, seconds and time
    zone) and ISO 8601 (``2024-03-11T09:05:00Z``). Values without a time zone are interpreted in ``zone``.
    Parsing is case-insensitive.
    """

    def extract_fields(pattern: str) -> Column:
        regex = rf"(?i)^\p{{IsWhite_Space}}*{pattern}\p{{IsWhite_Space}}*\z"
        return F.when(
            F.regexp_like(pub_date, F.lit(regex)),
            F.regexp_replace(pub_date, regex, _FIELDS_REPLACEMENT),
        )

    def build_timestamp(fields: Column) -> Column:
        year, month, day, hour, minute, second, zone_hours, zone_minutes = (
            fields[i].try_cast("int") for i in range(8)
        )
        month_from_name = F.array_position(
            F.lit([name[:3] for name in MONTHS]), F.upper(fields[1].substr(1, 3))
        )
        month = F.coalesce(month, month_from_name.cast("int"))
        parse_zone = F.when(fields[8] == "", zone).otherwise("UTC")
        wall_clock = F.try_make_timestamp(
            year, month, day, hour, minute, second, parse_zone
        )
        return F.timestamp_seconds(
            F.unix_seconds(wall_clock) - zone_hours * HOUR - zone_minutes * 60
        )

    # Pass the fields through a lambda so that Spark evaluates the regexes once instead of once per field.
    return F.transform(
        F.array(
            F.split(
                F.coalesce(
                    extract_fields(_RFC_2822_PATTERN), extract_fields(_ISO_8601_PATTERN)
                ),
                " ",
            )
        ),
        build_timestamp,
    )[0]
