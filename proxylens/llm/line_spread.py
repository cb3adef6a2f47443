"""Lines that recur across many sites, counted by mergeable sketches and removed as boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from proxylens.llm.shared import look_up, saved


#: ASCII white space, which counts neither at a line's ends nor as its text.
WHITE_SPACE = " \t\n\v\f\r"


def site_spread(lines: DataFrame, sites: int, margin: float = 0.2) -> DataFrame:
    """``line, n``: lines (``line, site``) found on at least ``sites`` distinct sites, with their number of rows.

    A HyperLogLog sketch per line merges across tasks and stays small however many sites a line has. Where the
    estimate lies within ``margin`` of the threshold, the sites are counted exactly.
    """
    spread = lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("about"))
    spread = saved(spread.filter((F.col("n") >= sites) & (F.col("about") >= sites * (1 - margin))), "spread")
    near = spread.filter(F.col("about") <= sites * (1 + margin)).select("line", "n")
    pairs = look_up(lines, near, "line", "n", F.col("site"), "left_semi", lines.count()).groupBy("line", "site").agg(F.count("*").alias("rows"))
    exact = pairs.groupBy("line").agg(F.count("*").alias("exact"), F.sum("rows").alias("n")).filter(F.col("exact") >= sites)
    clear = spread.filter(F.col("about") > sites * (1 + margin))
    return clear.select("line", "n").union(exact.select("line", "n"))


def without_shared_lines(
    documents: DataFrame, sites: int = 8, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Texts without the lines that at least ``sites`` sites share: ``doc_id, text, n_lines, n_removed``.

    Lines are compared without white space at their ends and regardless of case; blank lines are kept. All
    documents lose such a line, wherever it stands. A null site counts as a site of its own. A null text stays
    null and has no lines. Rows repeated with the same id lose the lines that any of them shares.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(site_col).cast("string"), F.lit("\x00")).alias("site"), F.split(text_col, "\n").alias("lines"))
    placed = texts.select("doc_id", "site", F.posexplode("lines").alias("at", "words"))
    placed = placed.withColumn("words", F.lower(F.btrim("words", F.lit(WHITE_SPACE)))).filter("words <> ''")
    placed = saved(placed.select("doc_id", "site", "at", F.xxhash64("words").alias("line")), "lines")
    shared = saved(site_spread(placed.select("line", "site"), sites), "shared")
    found = look_up(placed.select("doc_id", "at", "line"), shared, "line", "n", F.struct("doc_id", "at"), "left_semi", placed.count())
    gone = found.groupBy("doc_id").agg(F.collect_set("at").alias("gone")).withColumnRenamed("doc_id", "_id")
    whole = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    met = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains("gone", i))
    return met.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
