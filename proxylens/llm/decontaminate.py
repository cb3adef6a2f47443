"""Benchmark passages in training text, found with spaced seeds that tolerate changed words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from proxylens.llm.shared import look_up, plain_words, saved

#: Word positions that a seed compares; the positions between may differ. Wherever three tenths of 12 to 15 words are
#: changed, one of these seeds still fits; the first one finds short runs beside inserted words.
SEEDS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 2, 5), (0, 1, 3, 6))
#: Seeds of a benchmark up to this number are broadcast. Each is a hash and three numbers, so they stay below 100 MB.
BROADCAST_SEEDS = 1_000_000
#: Words by which a passage may shift against its item, to either side of a hit.
SHIFT = 2
#: A stretch of words is one number: its score in thousandths, times ``LENGTHS``, plus its length.
LENGTHS = 1 << 20


def seed_hash(seed: Sequence[int], at: Column) -> Column:
    """The hash of the ``words`` that ``seed`` compares when it lies at ``at``."""
    return F.xxhash64(F.lit(" ".join(map(str, seed))), *(F.get("words", at + i) for i in seed))


def seed_hashes(table: DataFrame, seeds: Sequence[Sequence[int]]) -> DataFrame:
    """``table`` (with ``words``) with a row per place ``at`` and seed that fits there, and the ``hash`` of its words."""
    placed = table.select("*", F.posexplode("words").alias("at", "_word"))
    hashes = [F.when(F.col("at") + F.lit(seed[-1]) < F.size("words"), seed_hash(seed, F.col("at"))) for seed in seeds]
    return placed.drop("_word").select("*", F.explode(F.array(*hashes)).alias("hash")).filter("hash is not null")


def best_stretch(item: Column, part: Column, least_words: int, least_same: float) -> Column:
    """The best stretch of ``least_words`` or more words that ``item`` and ``part`` share; negative if too few are equal.

    ``part`` begins ``SHIFT`` words before the place of the item. An equal word adds 1 - ``least_same`` to the score, any
    other word takes ``least_same`` from it. For each shift, the best score of every length up to ``least_words`` is
    carried from word to word, the last one for all longer stretches too. An inserted word moves on to the next shift
    and counts as a word that differs; at a word left out the stretch goes back by one shift.
    """
    share = round(least_same * 1000)
    equal, other = F.lit((1000 - share) * LENGTHS + 1), F.lit(1 - share * LENGTHS)
    none = F.array_repeat(F.lit(-(1 << 60)), least_words)
    shifts = range(2 * SHIFT + 1)

    def longer(stretches: Column, word: Column) -> Column:
        def add(old: Column) -> Column:
            longest = F.greatest(F.get(old, F.lit(least_words - 2)), F.get(old, F.lit(least_words - 1)))
            return F.transform(F.concat(F.array(F.lit(0).cast("long")), F.slice(old, 1, least_words - 2), F.array(longest)), lambda x: x + word)

        return F.get(F.transform(F.array(stretches), add), F.lit(0))  # so that ``stretches`` is computed once

    def best(state: Column) -> Column:
        return F.greatest(state["best"], *(F.get(state[f"at{k}"], F.lit(least_words - 1)) for k in shifts))

    def step(state: Column, i: Column) -> Column:
        after = []
        for k in shifts:
            before = state[f"at{k}"]
            if k + 1 in shifts:
                before = F.zip_with(before, state[f"at{k + 1}"], lambda a, b: F.greatest(a, b))
            if k:
                before = F.zip_with(before, longer(state[f"at{k - 1}"], other), lambda a, b: F.greatest(a, b))
            word = F.when(F.get(item, i) == F.get(part, i + k), equal).otherwise(other)
            after.append(longer(before, word).alias(f"at{k}"))
        return F.struct(best(state).alias("best"), *after)

    start = F.struct(F.lit(-(1 << 60)).alias("best"), *(none.alias(f"at{k}") for k in shifts))
    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start, step, best)


def _hits(texts: DataFrame, keys: DataFrame, seeds: Sequence[Sequence[int]]) -> DataFrame:
    """``doc_id, words, item, length, at`` wherever a seed of ``texts`` is one of ``keys`` (hash, item, length, item_at).

    ``at`` is the word at which the item would begin. Where there are too many keys to broadcast, only hashes and
    places are shuffled, frequent ones over many tasks, and a text's words meet its hits afterwards.
    """
    start = (F.col("at") - F.col("item_at")).alias("at")
    if keys.count() <= BROADCAST_SEEDS:
        return seed_hashes(texts, seeds).join(F.broadcast(keys), "hash").select("doc_id", "words", "item", "length", start)
    texts = texts.withColumn("text", F.xxhash64("words"))
    placed = saved(seed_hashes(texts.drop("doc_id"), seeds).select("text", "at", "hash"), "text-seeds")
    used = saved(placed.join(keys.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.count("*").alias("n")), "used-seeds")
    found = look_up(placed, keys.join(used, "hash"), "hash", "n", F.struct("text", "at"), "inner", placed.count())
    return texts.join(found.select("text", "item", "length", start).distinct(), "text").drop("text")


def contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: Sequence[Sequence[int]] = SEEDS,
    least_words: int = 12,
    least_same: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``documents``: ``doc_id, item_id, at, length, same``.

    Each seed hashes a fixed choice of word positions in every window of the test and training texts, so a hit
    survives other words at the positions left out. At a hit, item and document are laid side by side; the passage
    counts when any stretch of at least ``least_words`` words has the share ``least_same`` of them equal, also where
    words were inserted or left out. ``length`` and ``same`` are those of the best stretch, and ``at`` is the word of
    the document where the whole item would begin. Items of fewer words match where the document holds all of them
    unchanged, so an item of one common word is found in many documents. Empty and null texts never match. A document
    is reported once per item and place.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = saved(items.distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    short = items.filter(F.size("words") < least_words)
    runs = [tuple(range(r["n"])) for r in short.select(F.size("words").alias("n")).distinct().collect()]  # fewer than ``least_words``
    texts = documents.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("words"))
    keys = seed_hashes(items.filter(F.size("words") >= least_words), seeds)
    if runs:
        whole = F.coalesce(*(F.when(F.size("words") == len(run), seed_hash(run, F.lit(0))) for run in runs))
        keys = keys.unionByName(short.select("*", F.lit(0).alias("at"), whole.alias("hash")))
    keys = saved(keys.select("hash", "item", F.size("words").alias("length"), F.col("at").alias("item_at")).distinct(), "seeds")
    hits = _hits(texts, keys, list(dict.fromkeys([*map(tuple, seeds), *runs])))
    start = F.col("at")
    missing = F.greatest(SHIFT - start, F.lit(0))  # places before the document's first word
    part = F.slice("words", F.greatest(start - SHIFT, F.lit(0)) + 1, F.col("length") + 2 * SHIFT - missing)
    part = F.concat(F.array_repeat(F.lit(None).cast("string"), missing), part)
    hits = hits.select("doc_id", "item", "at", part.alias("part")).distinct()
    found = hits.join(items.withColumnRenamed("words", "_words"), "item").select("doc_id", "item_id", "at", F.col("_words").alias("item"), "part")
    best = best_stretch(F.col("item"), F.col("part"), least_words, least_same)
    same_run = F.slice("part", SHIFT + 1, F.size("item")) == F.col("item")
    all_equal = F.size("item").cast("long") * F.lit((1000 - round(least_same * 1000)) * LENGTHS + 1)
    best = F.when(F.size("item") >= least_words, best).when(same_run, all_equal)
    # A generator of no or one row, so that no filter repeats the comparison.
    passages = found.select("doc_id", "item_id", "at", F.explode(F.filter(F.array(best), lambda x: x >= 0)).alias("best"))
    length = F.col("best") % LENGTHS
    same = F.round(F.shiftright("best", 20) / 1000 + length * least_same) / length
    return passages.select("doc_id", "item_id", "at", length.cast("int").alias("length"), same.alias("same")).distinct()


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, **options: object) -> DataFrame:
    """``doc_id, item_ids, same``: documents that hold benchmark passages, with the items and the closest match."""
    passages = contaminated_passages(documents, benchmark, **options)
    return passages.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("same").alias("same"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least_item: int = 5, **options: object) -> DataFrame:
    """``documents`` without those that hold benchmark passages, all columns unchanged.

    Items of fewer than ``least_item`` words are no evidence, because such phrases stand in many clean documents.
    """
    id_col = str(options.get("id_col", "doc_id"))
    telling = benchmark.filter(F.size(plain_words(F.col("text"))) >= least_item)
    leaks = saved(contaminated_passages(documents, telling, **options).select(F.col("doc_id").alias("_leak_id")).distinct(), "leaks")
    return documents.join(leaks, documents[id_col].eqNullSafe(leaks["_leak_id"]), "left_anti")
