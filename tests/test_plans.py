"""The physical plans stay the ones the design relies on."""


from proxylens.functions import columns as C
from proxylens.plans import reports


def test_top_sites_plan_has_one_shuffle_and_no_python(spark, sf001):
    df = reports.top_sites_report(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "TakeOrderedAndProject" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("regexp_replace(line") == 1


def test_scan_prunes_columns_and_pushes_exclusion(spark, sf001):
    df = reports.top_sites_report(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<line:string>" in text
    assert "StringContains(line,velmora)" in text


def test_text_report_plan(spark, scratch):
    import os

    from proxylens.sources import text_logs

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    for i in range(12):
        with open(os.path.join(folder, f"access-{i}.log"), "w") as f:
            f.write(f'h size="{i}" url="http://d{i % 3}.example/x" fullreqtime="{i}"\n' * 50)
    df = reports.strict_report(text_logs.read_log(spark, folder), "velmora", unit="K")
    assert [r.visits for r in df.collect()] == [200, 200, 200]
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert text.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in text and "Python" not in text


def test_only_domains_with_a_pipe_are_split(spark):
    df = spark.createDataFrame([("a.example",), ("",), (None,), ("|b.example",), ("c|d",), ("|",)], "domain string")
    got = [r[0] for r in df.select(C.rankable_domain("domain")).collect()]
    assert got == ["a.example", None, None, "b.example", None, None]
    text = df.select(C.rankable_domain("domain"))._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Contains") < text.index("split")
