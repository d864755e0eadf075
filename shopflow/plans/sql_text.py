"""Shared DuckDB text fragments for the SQL that states each job's result."""

from __future__ import annotations

# ISO 8601 text to a UTC timestamp in DuckDB, null when unreadable.
ISO_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def iso_ts(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '{ISO_RE}') THEN TRY_CAST("
            f"CASE WHEN length({col}) = 10 THEN {col} || 'T00:00:00Z' "
            f"WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} "
            f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) END)")


def utc(expr: str) -> str:
    return f"(({expr}) AT TIME ZONE 'UTC')"


def distribution(table_sql: str, column: str, k: int | None, share: bool) -> str:
    """Top-k labels with counts (and share of the k), null as 'Unknown'."""
    limit = f"LIMIT {k}" if k else ""
    pct = (", CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10 AS pct"
           if share else "")
    return (f"WITH t AS ({table_sql}), "
            f"c AS (SELECT coalesce(CAST({column} AS VARCHAR), 'Unknown') AS label, "
            f"CAST(count(*) AS BIGINT) AS n FROM t GROUP BY 1), "
            f"k AS (SELECT * FROM c ORDER BY n DESC, label ASC {limit}) "
            f"SELECT label, n{pct} FROM k")


# Quote-aware CSV split in DuckDB (RE2 has no possessive quantifiers).
CSV_FIELD_RE = r',((?:[^,"]+|"[^"]*(?:"|$))*)'
DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def csv_raw(text: str) -> str:
    return f"regexp_extract_all(',' || {text}, '{CSV_FIELD_RE}', 1)"


def csv_fields(text: str) -> str:
    return (f"list_transform({csv_raw(text)}, lambda x: CASE WHEN regexp_matches(x, '^\"(?s:.*)\"$') "
            f"THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


def integral_key(text: str) -> str:
    dec = f"TRY_CAST({text} AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_matches({text}, '{DECIMAL_RE}') AND {dec} = floor({dec}) "
            f"THEN TRY_CAST({dec} AS BIGINT) END)")


def source_lines_cte(prefix: str | None, data_only: bool = True, drop_header_copies: bool = True) -> str:
    """CTE ``d``: lines of files under ``prefix`` with text, header, f (fields), n."""
    where = f"WHERE starts_with(file_name, '{prefix}')" if prefix else ""
    cond = ["TRUE"]
    if data_only:
        cond += ["line_no <> 1", "text <> ''"]
    if drop_header_copies:
        cond.append("(header IS NULL OR text <> header)")
    return (f"l AS (SELECT file_name, line_no, line, split_part(file_name, '/', 1) AS entity, "
            f"regexp_replace(line, '\\r$', '') AS text FROM source_lines {where}), "
            f"h AS (SELECT file_name, text AS header FROM l WHERE line_no = 1), "
            f"d AS (SELECT l.*, h.header, {csv_fields('l.text')} AS f, len({csv_raw('l.text')}) AS n "
            f"FROM l LEFT JOIN h USING (file_name) WHERE {' AND '.join(cond)})")
