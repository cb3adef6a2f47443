"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import datetime
import math

import duckdb

TABLES = ["proxy_lines", "saved_summaries", "domain_totals"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, digits))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = sorted(v.items())
    return ("n", "") if v is None else ("v", str(v))


def same_rows(df, tables_dir, sql, digits=6):
    cols, expected = duck(tables_dir, sql)
    got = df.collect()
    assert df.columns == cols
    a = sorted(tuple(_norm(x, digits) for x in r) for r in got)
    b = sorted(tuple(_norm(x, digits) for x in r) for r in expected)
    assert len(a) == len(b)
    assert a == b
