"""Laws that must hold for any input: merging splits, partition counts, round trips."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from proxylens.operators import summarize as S
from proxylens.plans import reports

DOMAINS = st.sampled_from(["a.example", "B.example", "b.example", "", "x|y"])
ROWS = st.lists(st.tuples(DOMAINS, st.integers(0, 10**6), st.integers(0, 10**7), st.integers(0, 3)), min_size=1, max_size=40)


def line(d, size, time):
    return f'h size="{size}" url="http://{d}/p" fullreqtime="{time}"'


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_merging_any_split_equals_whole(spark, rows):
    df = spark.createDataFrame([(line(d, s, t), part) for d, s, t, part in rows], "line string, part int")
    whole = {r.domain: r for r in reports.strict_summary(df.select("line"), "velmora").collect()}
    parts = None
    for p in range(4):
        piece = reports.strict_summary(df.filter(df.part == p).select("line"), "velmora")
        parts = piece if parts is None else parts.unionByName(piece)
    merged = {r.domain: r for r in S.merge_summaries(parts).collect()}
    assert whole.keys() == merged.keys()
    for d, w in whole.items():
        m = merged[d]
        assert w.visits == m.visits
        assert abs(w.avg_bytes - m.avg_bytes) <= 1e-9 * max(1.0, abs(w.avg_bytes))
        assert abs(w.avg_req_time - m.avg_req_time) <= 1e-9 * max(1.0, abs(w.avg_req_time))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 9))
def test_partition_count_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame([(line(d, s, t),) for d, s, t, _ in rows], "line string")
    one = reports.strict_report(df.coalesce(1), "velmora", unit="K").collect()
    many = reports.strict_report(df.repartition(parts), "velmora", unit="K").collect()
    assert one == many


FRAGMENTS = st.lists(
    st.sampled_from(['size="', 'url="', "http://", "https://", "fullreqtime=", '"', "/", " ", "a", "1", 'x="', "\t", "\n", "\u0085"]),
    max_size=30,
)


@settings(max_examples=150, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FRAGMENTS, min_size=1, max_size=30))
def test_first_quote_form_of_tolerant_pattern_is_equivalent(spark, parts):
    from proxylens.functions import columns as C
    from proxylens.functions import patterns as P

    # Made-up fragments of request lines, shuffled into odd shapes.
    df = spark.createDataFrame([("".join(p),) for p in parts], "line string")
    a = C.packed_request("line", P.LENIENT_REQUEST, full_match=True)
    b = C.packed_request("line", P.LENIENT_REQUEST_FIRST_QUOTE, full_match=True)
    assert df.filter(~a.eqNullSafe(b)).count() == 0
