"""SQL fragments that state what the queries compute, in DuckDB's dialect.

They serve as independent reference queries in the tests: the same results
written as plain SQL over the same tables, run by another engine.
"""

from __future__ import annotations

from proxylens.functions import patterns as P


def java_double(x: str) -> str:
    """DuckDB expression printing the DOUBLE ``x`` as Java does.

    DuckDB prints the shortest round-trip digits in Python's style
    (``10000000.0``, ``1e-05``); Java prints them plain for magnitudes in
    [10^-3, 10^7) and as ``d.dddE<n>`` otherwise. The digits are taken from
    DuckDB's text and laid out again. ``list_transform`` over a one-element
    list binds intermediate values.
    """
    digits = (
        "CASE WHEN contains(s, 'e') THEN "
        "{'d': rtrim(replace(split_part(s, 'e', 1), '.', ''), '0'), 'e': CAST(split_part(s, 'e', 2) AS INTEGER)} "
        "WHEN split_part(s, '.', 1) <> '0' THEN "
        "{'d': rtrim(split_part(s, '.', 1) || split_part(s, '.', 2), '0'), 'e': CAST(length(split_part(s, '.', 1)) - 1 AS INTEGER)} "
        "ELSE {'d': rtrim(ltrim(split_part(s, '.', 2), '0'), '0'), "
        "'e': CAST(-(length(split_part(s, '.', 2)) - length(ltrim(split_part(s, '.', 2), '0')) + 1) AS INTEGER)} END"
    )
    layout = (
        "CASE WHEN de.e BETWEEN -3 AND 6 THEN "
        "CASE WHEN de.e >= 0 THEN rpad(left(de.d, CAST(de.e + 1 AS INTEGER)), CAST(de.e + 1 AS INTEGER), '0') || '.' || "
        "coalesce(nullif(substr(de.d, CAST(de.e + 2 AS INTEGER)), ''), '0') "
        "ELSE '0.' || repeat('0', CAST(-de.e - 1 AS INTEGER)) || de.d END "
        "ELSE left(de.d, 1) || '.' || coalesce(nullif(substr(de.d, 2), ''), '0') || 'E' || CAST(de.e AS VARCHAR) END"
    )
    return (
        f"list_transform([CAST({x} AS DOUBLE)], lambda xv: CASE WHEN xv IS NULL THEN NULL "
        "WHEN isnan(xv) THEN 'NaN' "
        "WHEN isinf(xv) THEN CASE WHEN xv > 0 THEN 'Infinity' ELSE '-Infinity' END "
        "WHEN xv = 0 THEN '0.0' "
        "ELSE (CASE WHEN xv < 0 THEN '-' ELSE '' END) || "
        f"list_transform([CAST(abs(xv) AS VARCHAR)], lambda s: list_transform([{digits}], lambda de: {layout})[1])[1] "
        "END)[1]"
    )


def scaled_size(size: str, scale: str | None, upper: bool = False) -> str:
    """DuckDB expression for a size in a unit, as ``columns.scaled_size`` renders it."""
    divisor = {"K": "1024.0", "M": "1048576.0", "G": "1073741824.0"}.get(scale or "", "1.0")
    suffix = {"K": "Kb", "M": "Mb", "G": "Gb"}.get(scale or "", "b")
    text = f"({java_double(f'({size}) / {divisor}')} || '{suffix}')"
    if upper:
        return "NULL" if scale is None else f"upper{text}"
    return text


def rankable(domain: str) -> str:
    """DuckDB expression: the domain kept by a pipe-text round trip, else NULL."""
    pieces = f"list_filter(string_split_regex({domain}, '\\|+'), lambda x: x <> '')"
    return f"CASE WHEN len({pieces}) = 1 THEN {pieces}[1] END"


def pipe_pieces(text: str) -> str:
    return f"list_filter(string_split_regex({text}, '\\|+'), lambda x: x <> '')"


def last_field(key: str) -> str:
    """DuckDB expression: value of the last ``key="..."`` pair of ``line`` after white space, else NULL."""
    found = f"regexp_extract_all(line, '\\s{key}=\"([^\"]*)\"', 1)"
    return f"{found}[len({found})]"


STRICT = "^(?:" + P.STRICT_REQUEST + ")"
LENIENT = "^(?:" + P.LENIENT_REQUEST + ")$"


def strict_requests(source: str = "proxy_lines", where: str = "TRUE") -> str:
    """DuckDB query: strict requests of ``source`` with ``domain``, ``size_bytes``, ``req_time``."""
    return f"""
        SELECT *, CAST(m.size AS DOUBLE) AS size_bytes, m.url AS url, CAST(m.time AS DOUBLE) AS req_time,
               regexp_extract(m.url, '{P.URL_DOMAIN}', 1) AS domain
        FROM (SELECT *, regexp_extract(line, '{STRICT}', ['size', 'url', 'time']) AS m
              FROM {source} WHERE ({where}) AND regexp_matches(line, '{STRICT}')) _r
    """


def lenient_requests(source: str = "proxy_lines", where: str = "TRUE") -> str:
    """DuckDB query: tolerant requests of ``source`` (one row per line, nulls where it does not parse).

    ``where`` may use ``cut``, the line before its first tab.
    """
    return f"""
        SELECT *,
               CASE WHEN ok THEN TRY_CAST(m.size AS DOUBLE) END AS size_bytes,
               CASE WHEN ok THEN m.dom END AS domain,
               CASE WHEN ok THEN TRY_CAST(m.time AS DOUBLE) END AS req_time
        FROM (SELECT *, regexp_matches(cut, '{LENIENT}') AS ok,
                     regexp_extract(cut, '{LENIENT}', ['size', 'dom', 'time']) AS m
              FROM (SELECT *, split_part(line, chr(9), 1) AS cut FROM {source}) _c
              WHERE ({where})) _r
    """


def summary_lines(source: str = "saved_summaries") -> str:
    """DuckDB query: summary text rows with exactly four pieces, typed."""
    pieces = pipe_pieces("line")
    return f"""
        SELECT *, p[1] AS domain, CAST(p[2] AS DOUBLE) AS avg_bytes, CAST(p[3] AS DOUBLE) AS avg_req_time,
               CAST(p[4] AS BIGINT) AS visits
        FROM (SELECT *, {pieces} AS p FROM {source}) _s WHERE len(p) = 4
    """
