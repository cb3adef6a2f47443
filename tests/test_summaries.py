"""Summaries, merging, summary text and ranking on rows the tests build."""

import pytest

from conftest import lines_df
from proxylens.operators import ranking as R
from proxylens.operators import summarize as S
from proxylens.sources import summary_text as ST

SUMMARY = "domain string, avg_bytes double, avg_req_time double, visits bigint"


def test_merge_of_equal_means(spark):
    df = spark.createDataFrame([("www.example.com", 1024.0, 360.0, 1), ("www.example.com", 1024.0, 360.0, 3)], SUMMARY)
    assert [tuple(r) for r in S.merge_summaries(df).collect()] == [("www.example.com", 1024.0, 360.0, 4)]


def test_merge_is_visit_weighted(spark):
    df = spark.createDataFrame([("a", 100.0, 10.0, 1), ("a", 200.0, 50.0, 3)], SUMMARY)
    assert [tuple(r) for r in S.merge_summaries(df).collect()] == [("a", 175.0, 40.0, 4)]


def test_lenient_summary_counts_sizes(spark):
    df = spark.createDataFrame([(10.0, "d", 1.0), (None, "d", 5.0), (30.0, "d", None), (None, None, None)], "size_bytes double, domain string, req_time double")
    got = {r.domain: (r.avg_bytes, r.avg_req_time, r.visits) for r in S.summarize_domains_lenient(df).collect()}
    assert got == {"d": (20.0, 3.0, 2), None: (None, None, 0)}


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a||1||2||3", ("a", 1.0, 2.0, 3)),
        ("a|1|||2|3", ("a", 1.0, 2.0, 3)),
        ("|a||1||2||3", ("a", 1.0, 2.0, 3)),
        ("||1||2||3", None),
        ("a|b||1||2||3", None),
        ("", None),
        ("www.example.com||2048||360||5", ("www.example.com", 2048.0, 360.0, 5)),
        ("big||1.2345678E7||8.0||1", ("big", 12345678.0, 8.0, 1)),
    ],
)
def test_parse_summary_line(spark, line, expected):
    out = [tuple(r) for r in ST.parse_summary_lines(lines_df(spark, [line])).collect()]
    assert out == ([] if expected is None else [expected])


def test_non_integer_visits_fail(spark):
    with pytest.raises(Exception, match="non-integer"):
        ST.parse_summary_lines(lines_df(spark, ["a||1||2||3.0"])).collect()


def test_summary_rejects(spark):
    rows = ["a||1||2||3", "||1||2||3", "a|b||1||2||3", "", "x||y"]
    got = [(r.line, r.pieces, r.reason) for r in ST.summary_rejects(lines_df(spark, rows)).collect()]
    assert got == [("||1||2||3", 3, "no_domain"), ("a|b||1||2||3", 5, "pipe_in_domain"), ("", 0, "empty"), ("x||y", 2, "malformed")]


def test_summary_text_round_trip(spark, scratch):
    rows = [("www.a.example", 1024.0, 360.0, 4), ("", 812.5, 20331.0, 7), ("x||y.example", 1.0, 2.0, 1), ("|lead.example", 3.0, 4.0, 2), ("big", 1.0e7, 7.788650691509247e-06, 9)]
    df = spark.createDataFrame(rows, SUMMARY)
    assert ST.summary_lines(df).first().line == "www.a.example||1024.0||360.0||4"
    path = f"{scratch}/summary"
    ST.write_summary(df, path)
    assert sorted(tuple(r) for r in ST.read_summary_exact(spark, path).collect()) == sorted(rows)
    ranked = sorted(tuple(r) for r in ST.read_summary(spark, path).collect())
    assert ranked == sorted(tuple(r) for r in R.keep_rankable(df).collect())
    with pytest.raises(Exception):
        ST.write_summary(df, path)


def test_rank_order_is_utf8_bytes(spark):
    df = spark.createDataFrame([("b", 0.0, 0.0, 2), ("B", 0.0, 0.0, 2), ("a", 0.0, 0.0, 2), ("z", 0.0, 0.0, 10)], SUMMARY)
    got = [(r.position, r.domain) for r in R.rank_domains(df).orderBy("position").collect()]
    assert got == [(1, "z"), (2, "B"), (3, "a"), (4, "b")]


def test_top_domains_ties_and_empty(spark):
    df = spark.createDataFrame([(f"d{i:02d}", 0.0, 0.0, 5) for i in range(12)], SUMMARY)
    got = [(r.rank, r.domain) for r in R.top_domains(df, 10).orderBy("rank").collect()]
    assert got == [(i + 1, f"d{i:02d}") for i in range(10)]
    assert R.top_domains(df.limit(0), 10).count() == 0


def test_keep_rankable_and_label(spark):
    df = spark.createDataFrame([("", 1.0, 1.0, 1), ("|a", 1.0, 1.0, 2), ("a|b", 1.0, 1.0, 3), ("c|", 1.0, 1.0, 4), (" ", 1.0, 1.0, 5), (None, 1.0, 1.0, 6)], SUMMARY)
    assert sorted(r.domain for r in R.keep_rankable(df).collect()) == [" ", "a", "c"]
    assert sorted(str(r.domain) for r in R.label_unknown(df).collect()) == [" ", "a|b", "c|", "unknwsite", "unknwsite", "|a"]


def test_positions_shards_and_ties_across_partitions(spark):
    rows = [(f"d{i:04d}", 0.0, 0.0, (i % 7) + 1) for i in range(500)]
    df = spark.createDataFrame(rows, SUMMARY).repartition(13)
    expected = sorted(rows, key=lambda r: (-r[3], r[0]))
    pos = [(r.position, r.domain) for r in R.rank_domains(df).orderBy("position").collect()]
    assert pos == [(i + 1, r[0]) for i, r in enumerate(expected)]
    shards = R.partition_ranking(df, 10).collect()
    ordered = [r.domain for r in sorted(shards, key=lambda r: (r.shard, r.place))]
    assert ordered == [r[0] for r in expected]
    assert len({r.shard for r in shards}) == 10
    ties = {r.domain: (r.tie_position, r.group_size) for r in R.group_by_visits(df).collect()}
    for v in range(1, 8):
        group = sorted(r[0] for r in rows if r[3] == v)
        for i, d in enumerate(group):
            assert ties[d] == (i + 1, len(group))


def test_ten_rows_fill_ten_shards(spark):
    df = spark.createDataFrame([(f"d{i}", 0.0, 0.0, i + 1) for i in range(10)], SUMMARY)
    assert sorted(r.shard for r in R.partition_ranking(df, 10).collect()) == list(range(10))


def test_repeated_keys_spread_over_shards(spark):
    rows = [("hot.example", 1.0, 1.0, 7)] * 3000 + [(f"d{i}", 1.0, 1.0, i) for i in range(30)]
    df = spark.createDataFrame(rows, SUMMARY).repartition(8)
    shards = R.partition_ranking(df, 10)
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert max(sizes) < 0.5 * len(rows)
    ordered = [(r.visits, r.domain) for r in sorted(shards.collect(), key=lambda r: (r.shard, r.place))]
    assert ordered == sorted(((r[3], r[0]) for r in rows), key=lambda x: (-x[0], x[1]))
