"""Streaming jobs: results equal the batch queries, restarts neither lose nor repeat input."""

import datetime
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from proxylens.operators import quality
from proxylens.plans import reports
from proxylens.streaming import jobs as stream


def req(domain, size, time, hour=0, extra=""):
    return f'2024:01:01-{hour:02d}:00:00 gw-01 httpproxy[1]: {extra}size="{size}" url="http://{domain}/p" fullreqtime="{time}"'


# Made-up arrival waves of log lines (with repeats, own traffic and junk).
WAVES = [
    [req("a.example", 10, 1), req("a.example", 10, 1), req("b.example", 20, 2), "junk", req("v.example", 1, 1, extra='user="velmora" ')],
    [req("a.example", 30, 3), req("c|d.example", 5, 5), req("e.example", 7, 7)],
    [req("b.example", 40, 4), req("", 1, 1), 'size="x" url="https://bare.example" fullreqtime="1"'.replace('"x"', '"9"')],
]


def land(spark, landing, wave_no):
    rows = [(f"f{wave_no}", i + 1, datetime.datetime(2024, 1, 1, wave_no), x) for i, x in enumerate(WAVES[wave_no])]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")
    df.coalesce(1).write.parquet(os.path.join(landing, f"wave-{wave_no}"))
    return df


def all_lines(spark, upto):
    rows = [(x,) for w in WAVES[: upto + 1] for x in w]
    return spark.createDataFrame(rows, "line string")


def as_dict(df):
    return {r.domain: (round(r.avg_bytes, 9), round(r.avg_req_time, 9), r.visits) for r in df.collect()}


def test_domain_totals_survive_restart(spark, scratch):
    landing, store, ckpt, rep = (os.path.join(scratch, n) for n in ("in", "store", "ckpt", "reports"))
    land(spark, landing, 0)
    land(spark, landing, 1)
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", files_per_batch=1, report_folder=rep)
    assert as_dict(stream.domain_totals_table(spark, store)) == as_dict(reports.strict_summary(all_lines(spark, 1), "velmora"))
    land(spark, landing, 2)
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", files_per_batch=1, report_folder=rep)
    expected = as_dict(reports.strict_summary(all_lines(spark, 2), "velmora"))
    assert as_dict(stream.domain_totals_table(spark, store)) == expected
    # Nothing new: a rerun changes nothing.
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", files_per_batch=1, report_folder=rep)
    assert as_dict(stream.domain_totals_table(spark, store)) == expected
    # A stop after the store's commit but before the stream's own: the batch is replayed and changes nothing.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", files_per_batch=1, report_folder=rep)
    assert as_dict(stream.domain_totals_table(spark, store)) == expected
    latest = [tuple(r) for r in stream.latest_report(spark, rep).collect()]
    assert latest == [tuple(r) for r in reports.strict_report(all_lines(spark, 2), "velmora", unit="K").collect()]


def test_store_refuses_another_stream(spark, scratch):
    landing, other, store = (os.path.join(scratch, n) for n in ("in", "other", "store"))
    land(spark, landing, 0)
    land(spark, other, 1)
    stream.stream_domain_totals(spark, landing, store, os.path.join(scratch, "ckpt"), "velmora")
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        stream.stream_domain_totals(spark, other, store, os.path.join(scratch, "ckpt2"), "velmora")
    assert as_dict(stream.domain_totals_table(spark, store)) == as_dict(reports.strict_summary(all_lines(spark, 0), "velmora"))


def test_a_batch_that_stopped_while_writing_is_replaced(spark, scratch):
    landing, store, ckpt, rep = (os.path.join(scratch, n) for n in ("in", "store", "ckpt", "reports"))
    land(spark, landing, 0)
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", report_folder=rep)
    totals, report = stream.domain_totals_table(spark, store), stream.latest_report(spark, rep)
    before = [as_dict(totals), report.collect()]
    for folder in (store, rep):  # as a stop in the middle of a commit leaves it: more part files than there should be
        (own,) = os.listdir(folder)
        part = next(n for n in os.listdir(os.path.join(folder, own, "batch=0")) if n.startswith("part-"))
        shutil.copy(os.path.join(folder, own, "batch=0", part), os.path.join(folder, own, "batch=0", "part-half.parquet"))
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", report_folder=rep)
    assert [as_dict(stream.domain_totals_table(spark, store)), stream.latest_report(spark, rep).collect()] == before


def test_lines_delivered_again_count_once(spark, scratch):
    landing, store, board = (os.path.join(scratch, n) for n in ("in", "store", "board"))
    for name in ("first", "again"):
        land(spark, os.path.join(landing, name), 1)
        stream.stream_domain_totals(spark, landing, store, store + "-ckpt", "velmora", copies_within="1 hour")
        assert as_dict(stream.domain_totals_table(spark, store)) == as_dict(reports.strict_summary(spark.createDataFrame([(x,) for x in WAVES[1]], "line string"), "velmora"))


def test_gateway_health_counts_late_and_repeated_lines_once(spark, scratch):
    landing, board = os.path.join(scratch, "in"), os.path.join(scratch, "board")
    status = lambda code, hour, time=4: req("a.example", 1, time, hour, f'statuscode="200" statuscode="{code}" ')
    waves = [
        [(1, status(200, 5)), (2, status(503, 5, 8)), (3, status(499, 9)), (4, "junk"), (5, req("a.example", 1, 1))],
        [(1, status(200, 5)), (2, status(503, 5, 8)), (6, status(500, 5, 3)), (7, status("x", 5)), (8, status(600, 1))],
    ]
    for i, rows in enumerate(waves):
        df = spark.createDataFrame([("f", n, datetime.datetime(2024, 1, 1, 12), x) for n, x in rows], stream.LINES_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(landing, f"wave-{i}"))
        stream.stream_gateway_health(spark, landing, board, board + "-ckpt")
    got = sorted((r["gateway"], r["hour"].hour, r["requests"], r["failed"], r["avg_req_time"]) for r in stream.gateway_health_board(spark, board).collect())
    assert got == [("gw-01", 1, 1, 0, 4.0), ("gw-01", 5, 3, 2, 5.0), ("gw-01", 9, 1, 0, 4.0)]


def test_quarantine_is_exactly_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("in", "q", "ckpt"))
    frames = [land(spark, landing, 0)]
    stream.stream_line_quarantine(spark, landing, out, ckpt, "velmora")
    frames.append(land(spark, landing, 1))
    frames.append(land(spark, landing, 2))
    stream.stream_line_quarantine(spark, landing, out, ckpt, "velmora")
    stream.stream_line_quarantine(spark, landing, out, ckpt, "velmora")
    got = sorted((r.log_file, r.line_no, r.reason) for r in spark.read.parquet(out).collect())
    batch = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = sorted(tuple(r) for r in quality.rejected_lines(batch, "velmora", keep=["log_file", "line_no"]).collect())
    assert got == want
    assert ("f0", 4, "unmatched") in got and ("f0", 5, "excluded") in got and ("f1", 2, "unrankable_domain") in got


def test_hourly_windows_drop_late_lines(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("in", "h", "ckpt"))
    early = [(1, req("a.example", 10, 1, hour=0)), (2, req("a.example", 20, 1, hour=0)), (3, req("b.example", 5, 1, hour=5))]
    later = [(4, req("b.example", 7, 1, hour=9))]
    later.append((6, req("b.example", 7, 1, hour=23)))  # from a clock that runs ahead
    late = [(5, req("a.example", 99, 1, hour=0)), (7, req("c.example", 3, 1, hour=8))]
    for name, rows in (("w0", early), ("w1", later), ("w2", late), ("w3", [(8, req("d.example", 1, 1, hour=12))])):
        df = spark.createDataFrame(
            [("f", n, datetime.datetime(2024, 1, 1, 12), x) for n, x in rows],
            "log_file string, line_no bigint, received_at timestamp, line string",
        )
        df.coalesce(1).write.parquet(os.path.join(landing, name))
    stream.stream_hourly_windows(spark, landing, out, ckpt, "velmora", lateness="2 hours", files_per_batch=1)
    got = sorted((str(r.hour), r.domain, r.visits, r.avg_bytes) for r in spark.read.parquet(out).collect())
    # The hour-0 line of the last wave arrives after the watermark passed the end of hour 0: dropped.
    assert ("2024-01-01 00:00:00", "a.example", 2, 15.0) in got
    assert ("2024-01-01 05:00:00", "b.example", 1, 5.0) in got
    assert ("2024-01-01 08:00:00", "c.example", 1, 3.0) in got  # the wrong clock has closed no hour
    assert all(v < 3 for _, _, v, _ in got)


def test_summary_rollup_with_quarantine(spark, scratch):
    landing, store, rej, ckpt = (os.path.join(scratch, n) for n in ("in", "store", "rej", "ckpt"))
    files = {
        "summaries/2024-01-01/batch-1/part-r-00000": ["a||100.0||10.0||1", "||1.0||1.0||4", "b||5.0||5.0||2"],
        "summaries/2024-01-02/batch-1/part-r-00000": ["a||200.0||50.0||3", "x|y||1||1||1", ""],
    }
    for i, (path, lines) in enumerate(files.items()):
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as f:
            f.write("\n".join(lines) + "\n")
        stream.stream_summary_rollup(spark, landing, store, rej, ckpt)
    got = as_dict(stream.rollup_table(spark, store))
    assert got == {"a": (175.0, 40.0, 4), "b": (5.0, 5.0, 2)}
    reasons = sorted(r.reason for r in spark.read.parquet(rej).collect())
    assert reasons == ["empty", "no_domain", "pipe_in_domain"]


def test_summary_rollup_from_files_that_hold_many_saved_paths(spark, scratch):
    landing, store, rej, ckpt = (os.path.join(scratch, n) for n in ("in", "store", "rej", "ckpt"))
    waves = [
        [("s/1", "a||100.0||10.0||1"), ("s/1", "||1.0||1.0||4"), ("s/2", "b||5.0||5.0||2")],
        [("s/3", "a||200.0||50.0||3"), ("s/4", "x|y||1||1||1"), ("s/4", "")],
    ]
    for rows in waves:
        spark.createDataFrame(rows, "file_path string, line string").coalesce(1).write.mode("append").parquet(landing)
        stream.stream_summary_rollup(spark, landing, store, rej, ckpt, file_format="parquet")
    assert as_dict(stream.rollup_table(spark, store)) == {"a": (175.0, 40.0, 4), "b": (5.0, 5.0, 2)}
    rejected = sorted((r.file_path, r.reason) for r in spark.read.parquet(rej).collect())
    assert rejected == [("s/1", "no_domain"), ("s/4", "empty"), ("s/4", "pipe_in_domain")]


def test_domain_totals_from_raw_text_files(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("in", "store", "ckpt"))
    os.makedirs(landing)
    for w, rows in enumerate(WAVES):
        with open(os.path.join(landing, f"access-{w}.log"), "w") as f:
            f.write("\n".join(rows) + "\n")
    stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", file_format="text", files_per_batch=1)
    assert as_dict(stream.domain_totals_table(spark, store)) == as_dict(reports.strict_summary(all_lines(spark, 2), "velmora"))


def test_continuous_trigger_keeps_totals_current(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("in", "store", "ckpt"))
    land(spark, landing, 0)
    query = stream.stream_domain_totals(spark, landing, store, ckpt, "velmora", every="1 second")
    try:
        query.processAllAvailable()
        land(spark, landing, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_dict(stream.domain_totals_table(spark, store)) == as_dict(reports.strict_summary(all_lines(spark, 1), "velmora"))
