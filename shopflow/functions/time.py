"""ISO 8601 timestamp text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally 'T' or a space and a time with optional
# fraction, then an optional zone 'Z' or +-HH:MM.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text to a timestamp in UTC; anything else gives null.

    Text without a zone is read as UTC whatever the session time zone is.
    Impossible dates such as 1987-02-30 give null.
    """
    valid = text.rlike(ISO_TIMESTAMP)
    # Date-only text becomes midnight; zone-less text is pinned to UTC.
    with_time = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(with_time.rlike(_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(valid, zoned.try_cast("timestamp"))


def utc_year(ts: Column) -> Column:
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    return F.hour(F.to_utc_timestamp(ts, F.current_timezone()))


def date_text_year(text: Column) -> Column:
    """Year of readable ISO date text (month and day ignored), else null."""
    ok = parse_iso_timestamp(text).isNotNull()
    return F.when(ok, F.substring(text, 1, 4).cast("int"))


def age_in_year(birthdate: Column, as_of_year: int = 2024) -> Column:
    """Age in ``as_of_year`` from the birthdate's year, ignoring month and day."""
    return (F.lit(as_of_year) - date_text_year(birthdate)).cast("int")
