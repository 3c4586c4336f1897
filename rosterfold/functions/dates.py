"""Date and timestamp helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_YEAR = r"(?!0000)[0-9]{4}"
_MONTH_AND_YEAR = rf"(?i:{'|'.join(_SHORT_MONTHS + _MONTHS)}) {_YEAR}"
_ISO_8601 = rf"\A{_YEAR}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d))?\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return F.lit(to_utc(dt))


def date_literal(dt: datetime) -> Column:
    """Return the UTC date of a datetime as a literal."""
    return F.lit(to_utc(dt).date())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp like ``2020-01-31 08:00:00+00``, the input format for ID hashes."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(timestamp_ntz.cast("string"), F.lit("+00"))


def parse_month(text: Column) -> Column:
    """Parse a string like ``Mar 2021`` or ``march 2021`` to the first day of that month."""
    text = F.trim(text)
    month = F.find_in_set(
        F.lower(F.substring(text, 1, 3)), F.lit(",".join(_SHORT_MONTHS))
    )
    first_day = F.make_date(F.substring(text, -4, 4).cast("int"), month, F.lit(1))
    return F.when(text.rlike(rf"\A{_MONTH_AND_YEAR}\z"), first_day)


def parse_issue_month(note: Column | str) -> Column:
    """Parse the issue month from a note with a prefix like ``Issued Mar 2021``."""
    return parse_month(
        F.regexp_extract(note, rf"\AIssued ({_MONTH_AND_YEAR})(?: |\z)", 1)
    )


def parse_year(text: Column) -> Column:
    """Parse a string like ``2018`` or ``2018-06`` to the first day of that year or month."""
    return F.when(
        text.rlike(r"\A *[1-9][0-9]{3}(-(0[1-9]|1[0-2]))? *\z"), text.try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date (as midnight UTC) or second-precision timestamp with a UTC offset."""
    timestamp_str = F.when(text.contains("T"), text).otherwise(
        F.concat(text, F.lit("T00:00:00Z"))
    )
    return F.when(text.rlike(_ISO_8601), timestamp_str.try_cast("timestamp"))


def days_to_years(days: Column) -> Column:
    """Convert days to years, rounded to one decimal place."""
    return F.round(days / DAYS_PER_YEAR, 1)
