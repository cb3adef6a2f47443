"""Line parsing, domains, exclusion and number rendering on small rows the tests build."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from proxylens.functions import columns as C
from proxylens.operators import extract as X
from proxylens.operators import filters

# A made-up request line with the full field layout of a gateway log.
FULL_LINE = (
    '2024:03:05-09:15:00 gw-01 httpproxy[100]: id="0007" severity="info" sys="Web" sub="http" '
    'name="web request" action="pass" method="GET" srcip="192.0.2.10" dstip="198.51.100.7" user="" '
    'ad_domain="" statuscode="200" cached="0" profile="P1 (Office profile)" filteraction="F1 (Office filter)" '
    'size="8363" request="0x1a" url="http://www.example.com/img/logo.png" exceptions="" error="" authtime="0" '
    'dnstime="12" cattime="340" avscantime="0" fullreqtime="762134" device="0" auth="0" category="1,2" '
    'reputation="neutral" categoryname="News,Arts/Music" content-type="image/png"'
)

A = 'size="10" url="http://a.example/x" fullreqtime="5"'
CASES = [
    # line, strict (size, domain, time) or None when dropped, lenient (size, domain, time)
    (A, (10.0, "a.example", 5.0), (10.0, "a.example", 5.0)),
    ('size="10" url="http://a.example/x"', None, (None, None, None)),
    ('url="http://a.example/x" size="10" fullreqtime="5"', None, (None, None, None)),
    ('size="10" filesize="99" url="http://a.example/x" fullreqtime="5"', (99.0, "a.example", 5.0), (99.0, "a.example", 5.0)),
    (
        'size="10" url="http://a.example/x" ref_url="http://b.example/" fullreqtime="5"',
        (10.0, "b.example", 5.0),
        (10.0, "b.example", 5.0),
    ),
    ('size="10" url="https://a.example" fullreqtime="5"', (10.0, "", 5.0), (None, None, None)),
    ('size="10" url="https://a.example" t="a/b" fullreqtime="5"', (10.0, "", 5.0), (10.0, 'a.example" t="a', 5.0)),
    ('size="10" url="ftp://a.example/x" fullreqtime="5"', (10.0, "", 5.0), (None, None, None)),
    ('size="10" url="http:///x" fullreqtime="5"', (10.0, "", 5.0), (10.0, "", 5.0)),
    ('size="10" url="http://a.example/x"fullreqtime="5"', None, (10.0, "a.example", 5.0)),
    ('size="10"\turl="http://a.example/x" fullreqtime="5"', (10.0, "a.example", 5.0), (None, None, None)),
    ("", None, (None, None, None)),
]


def test_full_line_gives_one_request(spark):
    out = X.extract_domain_requests(lines_df(spark, [FULL_LINE]), keep=[]).collect()
    assert [(r.domain, r.size_bytes, r.req_time) for r in out] == [("www.example.com", 8363.0, 762134.0)]


def test_strict_extraction(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, line string")
    got = {r.id: (r.size_bytes, r.domain, r.req_time) for r in X.extract_domain_requests(df).collect()}
    want = {i: c[1] for i, c in enumerate(CASES) if c[1] is not None}
    assert got == want


def test_lenient_extraction(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, line string")
    got = {r.id: (r.size_bytes, r.domain, r.req_time) for r in X.extract_requests_lenient(df).collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}


def test_lenient_bad_numbers_become_null(spark):
    rows = ['size="" url="http://a.example/x" fullreqtime="5"', 'size="10" url="http://a.example/x" fullreqtime="-"']
    got = [(r.size_bytes, r.domain, r.req_time) for r in X.extract_requests_lenient(lines_df(spark, rows)).collect()]
    assert got == [(None, "a.example", 5.0), (10.0, "a.example", None)]


@pytest.mark.parametrize("line", ['size="" url="http://a.example/x" fullreqtime="5"', 'size="10" url="http://a.example/x" fullreqtime="-"'])
def test_strict_bad_number_fails(spark, line):
    with pytest.raises(Exception, match="non-numeric"):
        X.extract_requests(lines_df(spark, [line])).collect()


@pytest.mark.parametrize(
    "url,domain",
    [
        ("https://a.example", ""),
        ("HTTP://a.example/", ""),
        ("http://A.example:8080/", "A.example:8080"),
        # Made-up user and password, only to show credentials stay in the domain.
        ("http://u:p@a.example/", "u:p@a.example"),
        ("http://a.example?q=/y", "a.example?q="),
        ("http://a.example/a b", "a.example"),
        ("http:///x", ""),
        ("http://a|b.example/x", "a|b.example"),
    ],
)
def test_url_domain(spark, url, domain):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(C.url_domain("url")).first()[0] == domain


def test_exclusion_is_case_sensitive_substring(spark):
    rows = [
        'size="1" url="http://intranet.example/x" fullreqtime="1"',
        'user="intranet-7" size="1" url="http://a.example/x" fullreqtime="1"',
        'ad_domain="Intranet" size="1" url="http://a.example/x" fullreqtime="1"',
    ]
    df = lines_df(spark, rows)
    assert [r.line for r in filters.exclude_containing(df, "intranet").collect()] == [rows[2]]
    assert [r.line for r in filters.exclude_matching(df, ".*intranet.*").collect()] == [rows[2]]


def test_exclude_matching_is_anchored(spark):
    df = lines_df(spark, ["xx intranet yy", "intranet"])
    assert [r.line for r in filters.exclude_matching(df, "intranet").collect()] == ["xx intranet yy"]


SCALES = [
    (8363.0, "", "8363.0b", "8363.0B"),
    (8363.0, "K", "8.1669921875Kb", "8.1669921875KB"),
    (8363.0, "M", "0.007975578308105469Mb", "0.007975578308105469MB"),
    (8363.0, "G", "7.788650691509247E-6Gb", "7.788650691509247E-6GB"),
    (8363.0, "k", "8363.0b", "8363.0B"),
    (8363.0, None, "8363.0b", None),
    (10000000.0, "", "1.0E7b", "1.0E7B"),
]


@pytest.mark.parametrize("size,scale,strict,upper", SCALES)
def test_scaled_size(spark, size, scale, strict, upper):
    df = spark.createDataFrame([(size, scale)], "s double, u string")
    row = df.select(C.scaled_size("s", F.col("u")).alias("a"), C.scaled_size("s", F.col("u"), upper=True).alias("b")).first()
    assert (row.a, row.b) == (strict, upper)
    lit_row = df.select(C.scaled_size("s", scale).alias("a"), C.scaled_size("s", scale, upper=True).alias("b")).first()
    assert (lit_row.a, lit_row.b) == (strict, upper)


def test_parse_full_requests(spark):
    rows = [
        FULL_LINE,
        '2024:02:30-10:00:00 gw-01 httpproxy[1]: size="1"',
        'not a header size="1"',
        '2024:03:05-09:15:00 gw-02 pktlog[7]: a="1" a="2" b="x y" cut="unterminated',
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "id int, line string")
    out = {r.id: r for r in X.parse_full_requests(df).collect()}
    assert sorted(out) == [0, 3]
    assert out[0].gateway == "gw-01" and out[0].process == "httpproxy" and out[0].pid == 100
    assert out[0].fields["size"] == "8363" and out[0].fields["content-type"] == "image/png"
    assert len(out[0].fields) == 31
    assert out[3].fields == {"a": "2", "b": "x y"}
    assert str(out[3].event_time) == "2024-03-05 09:15:00"


def test_null_and_odd_lines_are_classified(spark):
    from proxylens.operators import quality

    rows = [None, "", "velmora", 'size="1" url="http://a|b.example/x" fullreqtime="1"', 'size="1" url="ftp://x/" fullreqtime="1"', 'size="1" url="http://ok.example/" fullreqtime="1"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "id int, line string")
    got = {r.id: r.outcome for r in quality.classify_lines(df, "velmora").collect()}
    assert got == {0: "unmatched", 1: "unmatched", 2: "excluded", 3: "unrankable_domain", 4: "empty_domain", 5: "ranked"}


def java_layout(x):
    """Python's shortest repr laid out as Java prints doubles (brute-force reference)."""
    if x == 0:
        return "0.0"
    sign = "-" if x < 0 else ""
    mant, _, exp = repr(abs(x)).partition("e")
    whole, _, frac = mant.partition(".")
    digits = (whole + frac).lstrip("0")
    point = len(whole.lstrip("0")) + int(exp or 0) if whole.strip("0") else int(exp or 0) - (len(frac) - len(frac.lstrip("0")))
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)


def test_double_text_is_shortest_round_trip(spark):
    import random

    rng = random.Random(3)
    values = [rng.uniform(10**e, 10**(e + 1)) for e in range(-6, 16) for _ in range(40)]
    values += [float(rng.randint(0, 2**53 - 1)) for _ in range(300)] + [1e7, 1e-3, 8363.0 / 1024**3, 1e15]
    # Below 2^53 the cast is the shortest round trip.
    values = [v for v in values if abs(v) < 2.0**53]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", C.double_text("x").alias("s")).collect():
        assert r.s == java_layout(r.x), r.x


def test_field_value_first_pair(spark):
    rows = ['a x="1" srcip="10.0.0.1" srcip="10.0.0.2"', 'srcip="9" b', 'a srcip="" b', "a xsrcip=\"5\"", None]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r[0] for r in df.select(C.field_value("line", "srcip")).collect()]
    assert got == ["10.0.0.1", None, "", None, None]


@pytest.mark.parametrize("pattern", [".*intranet.*", ".*a b.*", ".*x.y.*", ".*(?:intranet).*", "intranet", ".*intr[a]net.*"])
def test_full_match_agrees_with_the_regex(spark, pattern):
    # Made-up lines, some with line terminators inside.
    rows = ["intranet", "xx intranet yy", "intranet\n", "a\u2028intranet", "Intranet", "", "a b", "xay", "x.y", "no\rmatch intranet"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    fast = [r[0] for r in df.select(C.full_match("line", pattern)).collect()]
    regex = [r[0] for r in df.select(F.col("line").rlike("^(?:" + pattern + r")\z")).collect()]
    assert fast == regex


@pytest.mark.parametrize("mark", ["\u0085", "\u2028", "\u2029"])
def test_strict_request_beside_line_separators(spark, mark):
    request = 'size="7" url="http://a.example/x" fullreqtime="3"'
    lines = [f"head{mark}more {request}", f"{request} tail{mark}rest", f'size="7"{mark} url="http://a.example/x" fullreqtime="3"', f"{request}{mark}{request.replace('a.ex', 'b.ex')}"]
    got = X.extract_domain_requests(lines_df(spark, lines), keep=["line"]).collect()
    assert sorted((lines.index(r["line"]), r["domain"]) for r in got) == [(0, "a.example"), (1, "a.example"), (3, "a.example")]
