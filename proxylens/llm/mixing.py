"""Mixes of text sources that meet target weights, drawn by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from proxylens.llm.shared import look_up, saved

#: Steps into which the ranks of a source are cut to find where its target is met.
STEPS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size and others): each source's share of ``budget`` times all sizes.

    Sources in order of code points, null last, take ``weights`` in turn. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight, until none is above. There is one row per source,
    so the order over all of them is small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap per weight; the level at which the rest shares what is left is
    # the highest one that the next source's cap does not undercut.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return level.select(*sizes.columns, target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters a mix that gives every source its target number of words.

    A source whose target is r times its size takes floor(r) certain copies of each document. The rest is drawn by
    Pareto order sampling with unequal chances: a document's chance p of one more copy is the part of r behind the
    point, times the logarithm of the document's length relative to the source's mean over words. So long documents
    come more often than short ones. With u a fixed random number of the document, documents are taken in order of
    (u / (1 - u)) / (p / (1 - p)) until the target is met as closely as whole documents allow. The number u comes from the id and ``seed``, so a rerun gives the same mix. Empty and null
    texts have size 0 and are never taken; a null source is a source of its own; repeated rows are ranked one by
    one. Returns ``doc_id, source, size, source_size, target, copies, taken``.
    """
    sized = saved(documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    # A letter before each name keeps null apart from an empty name.
    sized = sized.withColumn("name", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    weight = F.log2(F.col("size") + 1.0)
    sizes = sized.groupBy("name", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), F.sum(weight * F.col("size")).alias("weights"))
    targets = source_targets(sizes, weights, budget, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    targets = saved(targets.withColumn("wanted", F.col("part") * F.col("source_size")).drop("source"), "targets")
    known = look_up(sized, targets, "name", "n", F.col("doc_id"), "inner", sized.count()).drop("name")
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    chance = F.col("part") * weight * F.try_divide(F.col("source_size"), F.col("weights"))
    chance = F.least(F.greatest(F.coalesce(chance, F.lit(0.0)), F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = u / (1 - u) * (1 - chance) / chance
    ranked = known.withColumn("odds", odds).withColumn("step", F.floor(F.col("odds") / (1 + F.col("odds")) * STEPS))
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    steps = steps.select(F.col("source").alias("_source"), F.col("step").alias("_step"), "before", "words")
    placed = ranked.join(steps, F.col("source").eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step"))).drop("_source", "_step")
    # Only the step in which a source meets its target needs an order of single documents.
    meets = (F.col("before") + F.col("words") > F.col("wanted")) & (F.col("before") < F.col("wanted"))
    in_order = Window.partitionBy("source", "step").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.filter(meets).withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    edge = edge.withColumn("drawn", F.col("ahead") + F.col("size") / 2 <= F.col("wanted"))
    clear = placed.filter(~meets).withColumn("ahead", F.col("before")).withColumn("drawn", F.col("before") + F.col("words") <= F.col("wanted"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("drawn").cast("long")).otherwise(0)
    both = edge.unionByName(clear).withColumn("copies", copies)
    return both.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``mix_sources`` takes it, all columns unchanged."""
    id_col = str(options.get("id_col", "doc_id"))
    taken = mix_sources(documents, **options).filter("copies > 0")
    taken = taken.groupBy("doc_id").agg(F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_taken_id")
    found = documents.join(taken, documents[id_col].eqNullSafe(taken["_taken_id"]))
    again = found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return again.select(*(documents[c] for c in documents.columns))
