"""Delimited-text and token helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

import re

# One field after a leading separator: runs of characters that are neither
# separator nor quote, or quoted spans (an unterminated quote runs to the end
# of the line). Possessive quantifiers keep long fields from backtracking.
_FIELD_AFTER_SEP = '{s}((?:[^{s}"]++|"[^"]*+(?:"|$))*+)'


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, "\r$", "")


def _quoted_split(line: Column, sep: str) -> Column:
    pattern = _FIELD_AFTER_SEP.format(s=re.escape(sep))
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)


def raw_fields(line: Column, sep: str = ",") -> Column:
    """Split a CSV line on ``sep`` outside double quotes, keeping quotes.

    Every line has at least one field; an empty line has one empty field and
    trailing empty fields count. Lines without a quote take the plain split,
    about ten times faster than the quote-aware expression.
    """
    plain = F.split(line, re.escape(sep), -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(_quoted_split(line, sep))


def unquote(field: Column) -> Column:
    """Drop the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields_from_raw(line: Column, raw: Column) -> Column:
    """Unquoted fields from ``raw_fields`` output (only quoted lines need work)."""
    return F.when(F.instr(line, '"') == 0, raw).otherwise(F.transform(raw, unquote))


def csv_fields(line: Column, sep: str = ",") -> Column:
    """Fields of a CSV line as ``array<string>``: quote-aware, unquoted."""
    plain = F.split(line, re.escape(sep), -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(F.transform(_quoted_split(line, sep), unquote))


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index)


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def strip_backslashes(c: Column) -> Column:
    """Remove every backslash (the repair for double-escaped JSON lines)."""
    return F.replace(c, F.lit("\\"), F.lit(""))


def normalize_null_tokens(c: Column, tokens=("", "null", "nan")) -> Column:
    """Null where the text is exactly one of the null tokens."""
    return F.when(~c.isin(*tokens), c)


# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def decimal_or_null(c: Column) -> Column:
    """Parse decimal-number text to double; anything else is null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def integral_key(c: Column) -> Column:
    """A number text with integral value ('12', '12.0') as bigint, else null.

    Numbers outside the bigint range and those with a fraction are null too.
    """
    as_dec = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("decimal(38,18)"))
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("bigint"))
