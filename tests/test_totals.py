"""Running totals: visit-weighted merging, exact unchanged rows, reruns and split merges."""

import datetime

from proxylens.plans import totals

TOTALS = "domain string, avg_bytes double, avg_req_time double, visits bigint, first_seen date, last_seen date"
SAVED = "file_path string, line string"


def saved_rows(spark):
    # Made-up saved summary files of two days, with a duplicate row and rejects.
    rows = [
        ("summaries/2024-05-02/batch-1/part-r-00000", "a||200.0||50.0||3"),
        ("summaries/2024-05-02/batch-1/part-r-00000", "a||200.0||50.0||3"),
        ("summaries/2024-05-03/batch-1/part-r-00001", "new||10.0||1.0||2"),
        ("summaries/2024-05-03/batch-1/part-r-00001", "||1.0||1.0||5"),
        ("summaries/2024-05-03/batch-2/part-r-00000", "a||0.0||0.0||6"),
    ]
    return spark.createDataFrame(rows, SAVED)


def stored(spark):
    d = datetime.date
    return spark.createDataFrame(
        [("a", 100.0, 10.0, 1, d(2024, 4, 1), d(2024, 4, 30)), ("old", 5.0, 5.0, 9, d(2024, 3, 1), d(2024, 3, 2))], TOTALS
    )


def as_dict(df):
    return {r.domain: (round(r.avg_bytes, 9), round(r.avg_req_time, 9), r.visits, r.first_seen, r.last_seen) for r in df.collect()}


def merge(spark, folder, *batches):
    for part in batches:
        totals.add_batches(part, folder)
    return as_dict(totals.current_totals(stored(spark), folder))


def test_merging_keeps_unchanged_rows(spark, scratch):
    got = merge(spark, f"{scratch}/merged", totals.saved_batches(saved_rows(spark)))
    d = datetime.date
    assert got["a"] == (round(1300 / 13, 9), round(310 / 13, 9), 13, d(2024, 4, 1), d(2024, 5, 3))
    assert got["new"] == (10.0, 1.0, 2, d(2024, 5, 3), d(2024, 5, 3))
    assert got["old"] == (5.0, 5.0, 9, d(2024, 3, 1), d(2024, 3, 2))
    assert set(got) == {"a", "new", "old"}


def test_rerun_merges_no_batch_twice(spark, scratch):
    batches = totals.saved_batches(saved_rows(spark))
    assert merge(spark, f"{scratch}/one", batches, batches) == merge(spark, f"{scratch}/two", batches)


def test_merging_in_parts_equals_merging_at_once(spark, scratch):
    batches = totals.saved_batches(saved_rows(spark))
    early = batches.filter(batches.day == datetime.date(2024, 5, 2))
    assert merge(spark, f"{scratch}/one", early, batches.exceptAll(early), early) == merge(spark, f"{scratch}/two", batches)
