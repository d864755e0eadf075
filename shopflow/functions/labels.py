"""Report label handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def report_label(c: Column) -> Column:
    """Null becomes 'Unknown'; empty strings and spelling are kept."""
    return F.coalesce(c.cast("string"), F.lit(UNKNOWN))


def share_half_up(n: Column, total: Column) -> Column:
    """100 * n / total rounded half up to one decimal, computed exactly.

    Integer arithmetic gives floor((2000 n + total) / (2 total)); dividing
    an exact multiple keeps the double exact before the final division by 10.
    """
    num = n * 2000 + total
    den = total * 2
    tenths = (num - F.pmod(num, den)) / den
    return tenths / 10
