"""Dates and timestamps from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A date, a 'T' or space, a time, and an optional zone (Z or +hh:mm).
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date in exactly ``yyyy-MM-dd`` form, else null."""
    if fmt == "yyyy-MM-dd":
        return F.when(text.rlike(ISO_DATE), F.try_to_date(text, fmt))
    return F.try_to_date(text, fmt)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to an instant, using its offset (Z or +hh:mm); no offset means UTC.

    Invalid times, such as hour 25, give null.  The result does not depend on
    the session time zone.
    """
    t = F.trim(text)
    zoned = F.when(t.rlike(HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_date_of_millis(millis: Column) -> Column:
    """The UTC date of epoch milliseconds; null outside the years 1 to 9999, also where a timestamp would overflow."""
    days = F.floor(millis / F.lit(86_400_000))
    return F.when(days.between(-719_162, 2_932_896), F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))
