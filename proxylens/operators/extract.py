"""Turning raw log lines into typed requests.

Two readings exist. The strict one drops lines that do not parse and fails the
job on a bad number; the tolerant one keeps one row per line and turns what
does not parse into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P

_PACKED = "__request"


def extract_requests(
    lines: DataFrame,
    line_col: str = "line",
    keep: list[str] | None = None,
    domain: bool = False,
    line_fields: dict[str, Column] | None = None,
) -> DataFrame:
    """Strict reading: typed size, url and request time for every line that parses.

    The request pattern runs once per line; a generator emits zero or one
    request per line, so no later filter can make Catalyst run the pattern a
    second time. Lines that do not match are dropped silently; a matching line
    with a non-numeric size or time fails the job.

    Output: the ``keep`` columns (all other input columns by default, without
    ``line_col``) plus ``size_bytes``, ``url`` and ``req_time``, ``domain``
    (see ``url_domain``) when asked for, and the ``line_fields``: columns
    computed from the input row for matching lines only. They are evaluated
    inside the generator, so filters on them stay above it and never repeat
    their work.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    packed = C.packed_request(line_col, P.STRICT_REQUEST, full_match=False)
    # Line fields are computed in the projection under the generator, where
    # common subexpressions are shared, and passed through it by reference.
    extras = {f"__field_{i}": expr for i, expr in enumerate((line_fields or {}).values())}
    staged = lines.select(*keep, *[e.alias(n) for n, e in extras.items()], F.col(line_col), packed.alias(_PACKED))
    size_txt, time_txt, url = C.unpack_request(F.col(_PACKED))
    fields = [
        C.checked_double(size_txt, "size").alias("size_bytes"),
        url.alias("url"),
        C.checked_double(time_txt, "fullreqtime").alias("req_time"),
    ]
    if domain:
        fields.append(C.url_domain(url).alias("domain"))
    for name, ref in zip(line_fields or {}, extras):
        fields.append(F.col(ref).alias(name))
    record = F.struct(*fields)
    record_type = staged.select(record.alias("r")).schema["r"].dataType.simpleString()
    matched = F.col(_PACKED) != F.col(line_col)
    empty = F.array().cast(f"array<{record_type}>")
    return staged.select(*keep, F.inline(F.when(matched, F.array(record)).otherwise(empty)))


def with_domain(df: DataFrame, url_col: str = "url", out_col: str = "domain") -> DataFrame:
    """Adds the strict profile's domain of a url column (see ``url_domain``)."""
    return df.withColumn(out_col, C.url_domain(url_col))


def extract_domain_requests(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, line_fields: dict[str, Column] | None = None
) -> DataFrame:
    """Strict requests keyed by domain: ``keep`` columns, ``line_fields``, ``domain``, ``size_bytes``, ``req_time``."""
    req = extract_requests(lines, line_col, keep, domain=True, line_fields=line_fields)
    extra = list(line_fields or {})
    keep = [c for c in req.columns if c not in ("size_bytes", "url", "req_time", "domain", *extra)]
    return req.select(*keep, *extra, "domain", "size_bytes", "req_time")


def first_tab_field(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cuts each line just before its first tab, as a tab-separated loader does."""
    return lines.withColumn(line_col, F.substring_index(F.col(line_col), "\t", 1))


def extract_requests_lenient(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, already_cut: bool = False
) -> DataFrame:
    """Tolerant reading: one row per line with ``size_bytes``, ``domain`` and ``req_time``.

    The line is cut at its first tab (unless ``already_cut``) and matched in
    full. The domain is the captured text between the scheme and the next
    ``/``, as it is. Bad numbers become null and a line that does not match
    gives three nulls.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    if already_cut:
        staged = lines.select(*keep, F.col(line_col))
    else:
        staged = lines.select(*keep, F.substring_index(F.col(line_col), "\t", 1).alias(line_col))
    staged = staged.select(
        *keep, F.col(line_col), C.packed_request(line_col, P.LENIENT_REQUEST_FIRST_QUOTE, full_match=True).alias(_PACKED)
    )
    size_txt, time_txt, domain = C.unpack_request(F.col(_PACKED))
    matched = F.col(_PACKED) != F.col(line_col)
    return staged.select(
        *keep,
        F.when(matched, C.lenient_double(size_txt)).alias("size_bytes"),
        F.when(matched, domain).alias("domain"),
        F.when(matched, C.lenient_double(time_txt)).alias("req_time"),
    )


def url_domains(requests: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per distinct url with its strict-profile domain."""
    return requests.select(url_col).distinct().select(url_col, C.url_domain(url_col).alias("domain"))


def parse_full_requests(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Full request records: header time, gateway, process, pid and every key-value field.

    Lines without a valid header are dropped. ``fields`` maps each key to its
    value; a repeated key keeps its last value and a line cut short keeps its
    complete pairs. Values stay text.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    # The header pattern runs once; its parts are cut from the short header text.
    staged = lines.select(*keep, line, F.regexp_extract(line, P.HEADER, 0).alias("__hdr"))
    hdr = F.col("__hdr")
    tokens = F.split(hdr, " ")
    proc = F.try_element_at(tokens, F.lit(3))
    body = F.substring(F.col(line_col), F.length(hdr), F.lit(1 << 30))
    parsed = staged.select(
        *keep,
        C.header_time_from(F.try_element_at(tokens, F.lit(1))).alias("event_time"),
        F.try_element_at(tokens, F.lit(2)).alias("gateway"),
        F.substring_index(proc, "[", 1).alias("process"),
        F.regexp_extract(proc, r"\[(\d+)\]", 1).try_cast("bigint").alias("pid"),
        F.regexp_extract_all(body, F.lit(P.KEY_VALUE), 1).alias("__keys"),
        F.regexp_extract_all(body, F.lit(P.KEY_VALUE), 2).alias("__values"),
    )
    keys, values = F.col("__keys"), F.col("__values")
    # A repeated key keeps its last value: walk the keys from the end, keep
    # each first sighting and look its value up at that position. Lines
    # without a repeated key (nearly all) take the direct path.
    rev_keys = F.reverse(keys)
    uniq = F.array_distinct(rev_keys)
    vals = F.transform(uniq, lambda k: F.element_at(values, (F.size(keys) - F.array_position(rev_keys, k) + 1).cast("int")))
    fields = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_arrays(keys, values)).otherwise(
        F.map_from_arrays(uniq, vals)
    )
    # Lines without a valid header (no header text, or an impossible time) are
    # dropped by a generator that emits zero or one record, so the header work
    # is not repeated in a pushed-down filter.
    names = [*keep, "event_time", "gateway", "process", "pid"]
    record = F.struct(*[F.col(c) for c in names], fields.alias("fields"))
    kept = F.when(F.col("event_time").isNotNull(), F.array(record)).otherwise(F.slice(F.array(record), 1, 0))
    return parsed.select(F.inline(kept))
