"""Jobs over raw text files and saved folders: round trips through fresh folders."""

import gzip
import os

import pytest

from proxylens.plans import jobs, reports
from proxylens.sources import summary_text as ST
from proxylens.sources import text_logs


def req(domain, size, time, extra=""):
    return f'2024:01:01-00:00:00 gw-01 httpproxy[1]: {extra}size="{size}" url="http://{domain}/p" fullreqtime="{time}"'


# Made-up log lines: four domains with clear visit counts, own traffic, junk.
LINES = (
    [req("a.example", 100, 10)] * 5
    + [req("b.example", 200, 20)] * 3
    + [req("B.example", 300, 30)] * 3
    + [req("c|d.example", 1, 1)] * 9
    + [req("x.example", 1, 1, 'user="velmora\\bob" ')] * 4
    + ['2024:01:01-00:00:00 gw-01 pktlog[2]: action="drop"', ""]
    + ['2024:01:01-00:00:00 gw-01 httpproxy[1]: size="7" url="https://bare.example" fullreqtime="7"']
)


def write_logs(folder):
    os.makedirs(os.path.join(folder, "gw-01", "day"), exist_ok=True)
    half = len(LINES) // 2
    with open(os.path.join(folder, "gw-01", "day", "access-1.log"), "w", newline="") as f:
        f.write("\r\n".join(LINES[:half]) + "\r\n")
    with gzip.open(os.path.join(folder, "gw-01", "day", "access-2.log.gz"), "wt", newline="") as f:
        f.write("\n".join(LINES[half:]) + "\n")
    # Made-up marker and hidden partial file that readers must skip.
    with open(os.path.join(folder, "_SUCCESS"), "w") as f:
        f.write("")
    with open(os.path.join(folder, ".part.tmp"), "w") as f:
        f.write(req("hidden.example", 1, 1) + "\n")


def test_read_log_files(spark, scratch):
    folder = os.path.join(scratch, "logs")
    write_logs(folder)
    got = sorted((r.log_file, r.line) for r in text_logs.read_log_files(spark, folder).collect())
    half = len(LINES) // 2
    want = sorted([("gw-01/day/access-1.log", x) for x in LINES[:half]] + [("gw-01/day/access-2.log", x) for x in LINES[half:]])
    assert got == want


def test_top_sites_job_round_trip(spark, scratch):
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    write_logs(folder)
    report = jobs.run_top_sites_job(spark, folder, out, "velmora", unit="K").collect()
    assert [(r.rank, r.domain, r.visits, r.avg_size) for r in report] == [
        (1, "a.example", 5, "0.09765625Kb"),
        (2, "B.example", 3, "0.29296875Kb"),
        (3, "b.example", 3, "0.1953125Kb"),
    ]
    saved = {r.domain: r.visits for r in ST.read_summary_exact(spark, f"{out}/summary").collect()}
    assert saved == {"a.example": 5, "b.example": 3, "B.example": 3, "c|d.example": 9, "": 1}
    part_files = sorted(p for p in os.listdir(f"{out}/ranking") if p.startswith("part-"))
    lines = []
    for p in part_files:
        with open(os.path.join(out, "ranking", p)) as f:
            lines += f.read().splitlines()
    assert [x.split("||")[0] for x in lines] == ["a.example", "B.example", "b.example"]
    again = jobs.report_from_ranking_folder(spark, f"{out}/ranking", "K").collect()
    assert again == report
    with pytest.raises(FileExistsError):
        jobs.run_top_sites_job(spark, folder, out, "velmora")


def test_lenient_job_writes_csv(spark, scratch):
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "csv")
    write_logs(folder)
    jobs.run_lenient_job(spark, folder, out, ".*velmora.*", unit="K").collect()
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert "c|d.example,9,9.765625E-4KB,1.0" in text
    assert ",0,," in text
    assert all(t.count(",") == 3 for t in text)


def test_strict_and_lenient_agree_on_clean_lines(spark):
    clean = spark.createDataFrame([(req(d, s, t),) for d, s, t in [("a.example", 1, 2), ("a.example", 3, 4), ("b.example", 5, 6)]], "line string")
    strict = {r.domain: (r.avg_bytes, r.avg_req_time, r.visits) for r in reports.strict_summary(clean, "velmora").collect()}
    lenient = {r.domain: (r.avg_bytes, r.avg_req_time, r.visits) for r in reports.lenient_summary(clean, ".*velmora.*").collect()}
    assert strict == lenient


def test_lenient_report_as_sql(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    lines.createOrReplaceTempView("test_lines")
    via_sql = [tuple(r) for r in reports.lenient_report_sql(spark, "test_lines", ".*velmora.*", unit="K").collect()]
    via_api = [tuple(r) for r in reports.lenient_report(lines, ".*velmora.*", unit="K").collect()]
    assert via_sql == via_api


def test_command_line_top_sites(spark, scratch, capsys):
    from proxylens.__main__ import main

    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    write_logs(folder)
    assert main(["top-sites", folder, out, "--unit", "K", "--token", "velmora"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert printed == ["a.example, 0.09765625Kb, 10.0, 5", "B.example, 0.29296875Kb, 30.0, 3", "b.example, 0.1953125Kb, 20.0, 3"]
    assert main(["report", f"{out}/ranking", "--unit", "K"]) == 0
    assert capsys.readouterr().out.splitlines() == printed


def test_first_field_reader_and_domain_column(spark, scratch):
    from proxylens.operators import extract

    folder = os.path.join(scratch, "tabbed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write('size="1"\turl="http://a.example/x" fullreqtime="2"\nno tab here\n\n')
    got = [r.line for r in text_logs.read_log_first_field(spark, folder).collect()]
    assert got == ['size="1"', "no tab here", ""]
    urls = spark.createDataFrame([("http://A.example:81/x",), ("https://b.example",), (None,)], "url string")
    assert [r.domain for r in extract.with_domain(urls).collect()] == ["A.example:81", "", None]


def test_bad_numbers_fail_only_in_counted_lines(spark):
    import pytest as _pytest

    # Made-up lines: a bad size in own traffic and in an unmatched line must not stop the report.
    ok_lines = [
        req("a.example", 10, 1),
        'user="velmora" size="x" url="http://v.example/p" fullreqtime="1"',
        'size="x" url="http://u.example/p"',
    ]
    df = spark.createDataFrame([(x,) for x in ok_lines], "line string")
    assert [(r.domain, r.visits) for r in reports.strict_report(df, "velmora").collect()] == [("a.example", 1)]
    bad = spark.createDataFrame([(x,) for x in ok_lines + ['size="x" url="http://b.example/p" fullreqtime="1"']], "line string")
    with _pytest.raises(Exception, match="non-numeric"):
        reports.strict_report(bad, "velmora").collect()


def test_lenient_job_refuses_existing_output(spark, scratch):
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "csv")
    write_logs(folder)
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        jobs.run_lenient_job(spark, folder, out, ".*velmora.*", unit="K")
