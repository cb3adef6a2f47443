"""Column expressions shared by the operators.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxylens.functions import patterns as P


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Request lines


def packed_request(line: str | Column, pattern: str, full_match: bool) -> Column:
    """Run a three-group request pattern once and pack its captures.

    The result is ``size"time"url`` when the line matches and the unchanged
    line when it does not. Size and time captures stop at the first double
    quote, so splitting the packed text on ``"`` with a limit of three gives
    the captures back even when the url holds quotes. A match always removes
    the key names, so a matched result never equals its line.
    """
    if full_match:
        anchored = "^(?:" + pattern + r")\z"
    else:
        # A search tries the start of the text and then the text after each line
        # terminator, which "." does not cross; what surrounds the match is dropped.
        anchored = r"^(?:(?s:.*?)[\n\r\x{85}\x{2028}\x{2029}])??(?:" + pattern + r")(?s:.*)\z"
    c = col(line)
    # Every request pattern needs these three keys; checking for them first
    # spares the backtracking search on lines that cannot match.
    possible = c.contains('size="') & c.contains('url="') & c.contains('fullreqtime="')
    return F.when(possible, F.regexp_replace(c, anchored, '$1"$3"$2')).otherwise(c)


# Characters Java's "." does not match (without flags): a line holding one can
# never be matched in full by a pattern made of ".*" and literal text.
LINE_TERMINATORS = ("\n", "\r", "\u0085", "\u2028", "\u2029")
_PLAIN_TEXT = re.compile(r"[^\\.^$|?*+()\[\]{}\n\r\u0085\u2028\u2029]+")


def full_match(text: str | Column, pattern: str) -> Column:
    """Whether ``pattern`` matches the whole text (Java semantics).

    The common shape ``.*<plain text>.*`` is answered with substring tests:
    it matches exactly when the text contains the plain text and no line
    terminator. Any other pattern is anchored at both ends and run as a regex.
    """
    c = col(text)
    inner = pattern[2:-2] if pattern.startswith(".*") and pattern.endswith(".*") else ""
    if inner and _PLAIN_TEXT.fullmatch(inner):
        has_terminator = None
        for t in LINE_TERMINATORS:
            has_terminator = c.contains(t) if has_terminator is None else has_terminator | c.contains(t)
        return c.contains(inner) & ~has_terminator
    return c.rlike("^(?:" + pattern + r")\z")


def unpack_request(packed: Column) -> list[Column]:
    """Size text, time text and url (or domain) text of a packed match."""
    parts = F.split(packed, '"', 3)
    return [F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3)]


def checked_double(text: Column, what: str) -> Column:
    """Number from text; a non-numeric value fails the job.

    ``try_cast`` keeps the behaviour independent of the session's ANSI flag.
    """
    return F.coalesce(
        text.try_cast("double"),
        F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), F.coalesce(text, F.lit("null")))),
    )


def lenient_double(text: Column) -> Column:
    """Number from text, null when the text is not a number."""
    return text.try_cast("double")


def url_domain(url: str | Column) -> Column:
    """Text after a lower-case ``http://`` or ``https://`` up to the next ``/``.

    Case, port, credentials and query text are kept; no match gives ''.
    """
    return F.regexp_extract(col(url), P.URL_DOMAIN, 1)


def pipe_pieces(text: str | Column) -> Column:
    """Pieces of a text split on runs of ``|``; leading and trailing pipes give no piece."""
    return F.array_remove(F.split(col(text), P.PIPE_RUN), "")


def rankable_domain(domain: str | Column) -> Column:
    """The domain a save-and-reload round trip keeps, or null when it is lost.

    A domain survives when splitting it on runs of ``|`` gives exactly one
    non-empty piece; that piece is the domain read back. Only domains that hold
    a pipe are split.
    """
    d = col(domain)
    pieces = pipe_pieces(d)
    return F.when(d.contains("|"), F.when(F.size(pieces) == 1, pieces[0])).otherwise(F.nullif(d, F.lit("")))


def field_value(line: str | Column, key: str) -> Column:
    """Value of the first `` key="..."`` pair of a line, null when absent.

    The pattern starts with a literal, which the regex engine finds quickly;
    a presence test plus an extraction beats one anchored lazy search.
    """
    pattern = " " + key + r'="([^"]*)"'
    c = col(line)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def last_field_value(line: str | Column, key: str, value: str = r'[^"]*') -> Column:
    """Value of the last ``key="..."`` pair of a line after white space, null when there is none.

    Only pairs whose whole value matches ``value`` count.
    """
    pattern = r"(?s)^.*\s" + key + '="(' + value + ')"'
    c = col(line)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def wall_time(micros: str | Column) -> Column:
    """Microseconds since 1970 as a date and time without a zone."""
    seconds = (col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def header_time_from(text: Column, zone: str | None = None) -> Column:
    """A ``yyyy:MM:dd-HH:mm:ss`` text as a timestamp, null unless it is a real date and time.

    Without ``zone`` the result is zone-less (``TIMESTAMP_NTZ``); with a zone
    the wall-clock time is read in that zone and the result is an instant.
    """
    digits = F.split(text, "[-:]")
    part = [F.try_element_at(digits, F.lit(i + 1)) for i in range(6)]
    ok = text.rlike(r"^\d{4}:\d{2}:\d{2}-\d{2}:\d{2}:\d{2}$") & (part[5].try_cast("int") < 60)
    parts = [p.try_cast("int") for p in part[:5]] + [part[5].try_cast("decimal(8,6)")]
    if zone is None:
        return F.when(ok, F.try_make_timestamp_ntz(*parts))
    return F.when(ok, F.try_make_timestamp(*parts, timezone=F.lit(zone)))


def header_time(line: str | Column, zone: str | None = None) -> Column:
    """Header time of a line (its first 19 characters); see ``header_time_from``.

    Null when the text is not a valid ``yyyy:MM:dd-HH:mm:ss`` date and time.
    """
    return header_time_from(F.substring(col(line), 1, 19), zone)


def header_hour(line: str | Column) -> Column:
    """The full hour of a line's header time without a zone, null where ``header_time`` is."""
    start = header_time_from(F.concat(F.substring(col(line), 1, 13), F.lit(":00:00")))
    return F.when(F.substring(col(line), 14, 6).rlike("^:[0-5][0-9]:[0-5][0-9]$"), start)


def header_gateway(line: str | Column) -> Column:
    """Second space-separated token of a line: the gateway after the header time."""
    return F.try_element_at(F.split(col(line), " "), F.lit(2))


# ---------------------------------------------------------------------------
# Number rendering


def double_text(value: str | Column) -> Column:
    """A double as Java prints it: plain between 10^-3 and 10^7 (``8.0``), else ``d.dddE<n>``.

    Spark's cast uses the JVM's algorithm, which gives the shortest decimal
    that reads back to the same double for every magnitude below 2^53, far
    above any mean size or request time. Beyond that the JVM of some Java
    versions can print a digit more than needed; an exact rendering there
    made every report's plan markedly slower, so it is not done.
    """
    return col(value).cast("string")


def _unit_case(scale: Column, choose) -> Column:
    expr = None
    for letter, (divisor, suffix) in P.SIZE_UNITS.items():
        value = choose(divisor, suffix)
        expr = F.when(scale == letter, value) if expr is None else expr.when(scale == letter, value)
    return expr.otherwise(choose(1.0, P.BYTES_SUFFIX))


def scaled_size(size: str | Column, scale: str | Column | None, upper: bool = False) -> Column:
    """Mean size rendered in a unit.

    ``K``, ``M`` and ``G`` divide by 1024, 1024^2 and 1024^3 and append ``Kb``,
    ``Mb`` and ``Gb``; any other scale keeps bytes and appends ``b``. With
    ``upper`` the whole text is upper-cased and a null scale gives null, as the
    tolerant profile's formatter does.
    """
    if scale is None or isinstance(scale, str):
        scale_col = F.lit(scale).cast("string")
    else:
        scale_col = scale
    size_col = col(size)
    divisor = _unit_case(scale_col, lambda d, s: F.lit(d))
    suffix = _unit_case(scale_col, lambda d, s: F.lit(s))
    text = F.concat(double_text(size_col / divisor), suffix)
    if upper:
        return F.when(scale_col.isNotNull(), F.upper(text))
    return text


def summary_text(domain: Column, avg_bytes: Column, avg_req_time: Column, visits: Column) -> Column:
    """A summary row as one double-pipe separated text line."""
    fields = F.array(domain, double_text(avg_bytes), double_text(avg_req_time), visits.cast("string"))
    return F.array_join(fields, P.SUMMARY_SEPARATOR, "")
