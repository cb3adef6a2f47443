"""Near-duplicate documents: a Jaccard join over word n-grams with multi-match prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from proxylens.llm.shared import linked_groups, look_up, saved, short_batches

#: Slots of the table of shingle frequencies that orders shingles, two bytes each when broadcast.
SLOTS = 1 << 22
#: Documents of a shared shingle that are paired with each other; more are compared with their centre first.
SMALL = 48
#: Documents far from their centre that are paired with all that meet them in a shingle; more get a new centre.
FEW_FAR = 200
#: Prefix shingles that two documents must share, because unlike texts often share one or two rare ones.
MATCHES = 4
#: Ids of candidate texts up to this number are broadcast (8 MB); beyond it their texts are shuffled.
BROADCAST_IDS = 1_000_000
#: Multiplier that spreads hashes over all 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordIds:
    """64-bit ids of the words of a text, found for all its words at once, eight bytes of each at a time."""

    def __init__(self) -> None:
        self.blank = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
        self.first_bytes = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def of(self, text: str | None) -> np.ndarray:
        """The ids of the words of ``text`` in their order, A-Z in lower case."""
        raw = b" " + (text or "").encode("utf-8", "replace").lower() + b" " * 8
        blank = self.blank[np.frombuffer(raw, np.uint8)]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        at, left = edges[::2], edges[1::2] - edges[::2]
        eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))  # the eight bytes from each place on
        ids, open_words = left.astype(np.uint64) * SPREAD, np.arange(len(at))
        while len(open_words):
            mixed = (ids[open_words] ^ (eight[at] & self.first_bytes[np.minimum(left, 8)])) * SPREAD
            ids[open_words] = mixed ^ (mixed >> np.uint64(29))
            longer = left > 8
            open_words, at, left = open_words[longer], at[longer] + 8, left[longer] - 8
        return ids


def shingles(text: str | None, words_each: int, ids: WordIds) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words_each`` words, A-Z in lower case; shorter texts are one run."""
    of = ids.of(text)
    if not len(of):
        return of
    width = min(words_each, len(of))
    mixed = np.full(len(of) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ of[i : len(of) - width + 1 + i]) * SPREAD
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def pack(hashes: np.ndarray) -> bytes:
    """The low 40 bits of each hash."""
    return np.ascontiguousarray(hashes, np.uint64).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """What ``pack`` has kept."""
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def shingle_levels(texts: DataFrame, words_each: int) -> np.ndarray:
    """For each slot, the number of documents whose shingles fall there, 65,535 at most.

    In a large corpus every slot holds many rare shingles, and a frequent one stands out by little. So the numbers are
    kept as they are: rounded ones would let shingles of a hundred documents look as rare as those of one.
    """
    part = 1 << 14

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, counts = WordIds(), np.zeros(SLOTS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                counts[(shingles(text, words_each, ids) % np.uint64(SLOTS)).astype(np.int64)] += 1
        for at in range(0, SLOTS, part):
            if most := (piece := counts[at : at + part]).max():
                yield pd.DataFrame({"at": [at], "counts": [piece.astype(np.min_scalar_type(most)).tobytes()]})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        size = min(part, SLOTS)
        total = np.zeros(size, np.int64)
        for piece in pieces["counts"]:
            total += np.frombuffer(piece, f"u{len(piece) // size}")
        return pd.DataFrame({"at": pieces["at"].iloc[:1], "counts": [np.minimum(total, 65535).astype(np.uint16).tobytes()]})

    rows = texts.select("text").mapInPandas(count, "at long, counts binary").groupBy("at").applyInPandas(add, "at long, counts binary")
    levels = np.zeros(SLOTS, np.uint16)
    for row in rows.collect():  # two bytes per slot in all
        levels[row["at"] : row["at"] + part] = np.frombuffer(row["counts"], np.uint16)
    return levels


def levels_of(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """What the slots of ``hashes`` hold."""
    return levels[(hashes % np.uint64(len(levels))).astype(np.int64)]


def in_order(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """``hashes``, the rarest first."""
    return hashes[np.lexsort((hashes, levels_of(hashes, levels)))]


def prefixes(texts: DataFrame, levels: np.ndarray, words_each: int, percent: int) -> DataFrame:
    """``doc_id, n, digest, matches, centre, prefix``: each document's rarest shingles and the matches it asks for.

    Two sets of n shingles that reach ``percent`` share at least k of their n - ceil(n * percent / 100) + k rarest, if
    they share k at all. ``centre`` tells how common the prefix is.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, levels = WordIds(), shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text, words_each, ids)
                n = len(own)
                least = -(-percent * n // 100)  # shingles that a linked document has in common with this one
                matches = min(MATCHES, least)
                kept = in_order(own, levels)[: n - least + matches] if percent * (n + 1) <= 100 * n else own[:0]
                centre = float(levels_of(kept, levels).mean()) if len(kept) else 0.0
                rows.append((doc_id, n, blake2b(own.tobytes(), digest_size=16).digest(), matches, centre, kept.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "matches", "centre", "prefix"])

    return texts.mapInPandas(build, "doc_id long, n long, digest binary, matches int, centre double, prefix array<long>")


def _reaches(a: int, b: int, both: int, percent: int) -> bool:
    return 100 * both >= percent * (a + b - both)


def _candidate_sets(texts: DataFrame, ids: DataFrame, words_each: int) -> DataFrame:
    """``id, shingles``: the packed shingles of the documents in ``ids``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds()
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [pack(shingles(x, words_each, known)) for x in batch["text"]]})

    few = ids.count() <= BROADCAST_IDS
    found = texts.join(F.broadcast(ids) if few else ids, texts["doc_id"] == ids["id"], "left_semi")
    return saved(found.mapInPandas(build, "id long, shingles binary").dropDuplicates(["id"]), "sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets reach ``percent``."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["sa"], batch["sb"]):
                both = len(np.intersect1d(unpack(x), unpack(y), assume_unique=True))
                keep.append(_reaches(len(x) // 5, len(y) // 5, both, percent))
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInPandas(verify, "a long, b long")


def _beside_centres(members: DataFrame, sets: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """``centre, id, n, both, far, prefix``: each member compared with its centre, which is no larger than itself.

    If one of two linked documents doesn't link to the centre (it is ``far``), they share shingles that the centre
    lacks: what both have in common is more than the far one has in common with the centre. How many follows from the
    sizes, so ``prefix`` has the rarest of a member's own shingles among which they must meet.
    """
    shared = members.sparkSession.sparkContext.broadcast(levels)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for centre, member, x, y in zip(batch["centre"], batch["id"], batch["theirs"], batch["ours"]):
                mid, own = unpack(x), unpack(y)
                beyond = in_order(np.setdiff1d(own, mid, assume_unique=True), shared.value)
                p, n, both = len(mid), len(own), len(own) - len(beyond)
                least = percent * (n - p) // (100 + percent) + 1
                far = not _reaches(p, n, both, percent)
                if far:
                    partner = max(p, -(-percent * n // 100))
                    least = max(least, -(-percent * (n + partner) // (100 + percent)) - both)
                rows.append((centre, member, n, both, far, beyond[: max(0, len(beyond) - least + 1)].view(np.int64)))
            yield pd.DataFrame(rows, columns=["centre", "id", "n", "both", "far", "prefix"])

    sizes = members.groupBy("centre").agg(F.count("*").alias("size"))
    centres = saved(sizes.join(sets.withColumnRenamed("id", "centre"), "centre").withColumnRenamed("shingles", "theirs"), "centres")
    near = look_up(members, centres, "centre", "size", F.col("id"), "inner", members.count())
    near = near.join(sets.withColumnRenamed("shingles", "ours"), "id").select("centre", "id", "theirs", "ours")
    return saved(near.mapInPandas(compare, "centre long, id long, n long, both long, far boolean, prefix array<long>"), "compared")


def _around_smallest(members: DataFrame, sets: DataFrame, levels: np.ndarray, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links and candidate pairs (a, b) among documents most of which differ too much to link, without pairing them all.

    ``members`` has ``centre, id``; a centre is the smallest of its group. Documents that link to their centre are linked to each other through it. A far one
    can still link to another member, and then meets it in a shingle that the centre lacks. Few far ones are paired
    with all that meet them there; many get a centre of their own, until none are left. All of them share one shingle more
    than before, which ends this.
    """
    links = pairs = members.sparkSession.createDataFrame([], "a long, b long")
    while not members.isEmpty():
        near = _beside_centres(members, sets, levels, percent)
        links = links.union(near.filter(~F.col("far")).select("centre", "id"))
        parts = near.select("id", "n", "both", "far", "centre", F.posexplode("prefix").alias("at", "shingle"))
        parts = parts.select("id", "n", "both", "far", (F.col("n") - F.col("both") - F.col("at")).alias("left"), F.xxhash64("centre", "shingle").alias("key"))
        held = parts.groupBy("key").agg(F.count("*").alias("size"), F.count_if("far").alias("apart"), F.min(F.struct("n", "id"))["id"].alias("middle"))
        held = saved(held.filter("size > 1 and apart > 0"), "met")
        common = saved(look_up(parts, held, "key", "size", F.col("id"), "inner", parts.count()), "meeting")
        few = common.filter(F.col("apart") <= FEW_FAR)
        a, b = (few.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "both", "far", "left"))) for x in "ab")
        # What linked documents share beyond the centre must still lie ahead where they first meet.
        beyond = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9) - F.least("both_a", "both_b")
        alike = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (F.least("left_a", "left_b") >= beyond)
        found = a.filter("far_a").join(b, "key").filter((~F.col("far_b") | (F.col("id_a") < F.col("id_b"))) & (F.col("id_a") != F.col("id_b")) & alike)
        pairs = pairs.union(found.select("id_a", "id_b"))
        members = common.filter(F.col("apart") > FEW_FAR).filter("id <> middle").select(F.col("middle").alias("centre"), "id").distinct()
        members = saved(members, "members")
    return links, pairs


def _around_centres(members: DataFrame, sets: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """Links among documents that share a common shingle, without pairing them all.

    ``members`` has ``centre, id``. Each document is compared with its centre. Those that link to it are linked to
    each other through it. A document that does not can still link to another member; then both differ from the
    centre in the same shingles, so a prefix of these differences, the rarest first, finds the pair. Groups whose
    members mostly don't link to the centre are compared around their smallest member instead.
    """
    shared = members.sparkSession.sparkContext.broadcast(levels)
    slack = lambda a, b: (100 - percent) * (a + b) // (100 + percent)  # most differences of a linked pair

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for centre, member, x, y in zip(batch["centre"], batch["id"], batch["theirs"], batch["ours"]):
                mid, own = unpack(x), unpack(y)
                apart = in_order(np.setxor1d(mid, own, assume_unique=True), shared.value)
                p, n, d = len(mid), len(own), len(apart)
                far = d > slack(p, n)
                if far:
                    length = min(d, slack(n, 100 * n // percent) + 1)
                else:
                    least = max(1, -int(-(d + (100 - percent) * (p - n) / (100 + percent)) // 2))
                    length = max(0, d - least + 1)
                rows.append((centre, member, n, far, pack(apart), apart[:length].view(np.int64)))
            yield pd.DataFrame(rows, columns=["centre", "id", "n", "far", "apart", "prefix"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = [len(np.setxor1d(unpack(x), unpack(y), assume_unique=True)) for x, y in zip(batch["xa"], batch["xb"])]
            yield batch.loc[np.array(apart) <= slack(batch["na"], batch["nb"]), ["a", "b"]]

    sizes = members.groupBy("centre").agg(F.count("*").alias("size"))
    centres = saved(sizes.join(sets.withColumnRenamed("id", "centre"), "centre").withColumnRenamed("shingles", "theirs"), "centres")
    near = look_up(members, centres, "centre", "size", F.col("id"), "inner", members.count())
    near = near.join(sets.withColumnRenamed("shingles", "ours"), "id").select("centre", "id", "theirs", "ours")
    near = saved(near.mapInPandas(compare, "centre long, id long, n long, far boolean, apart binary, prefix array<long>"), "apart")
    # Pages of one template are mostly far from each other. All of them lack what is the centre's own, so they are
    # compared by what they have themselves.
    groups = near.groupBy("centre").agg(F.count("*").alias("size"), F.count_if("far").alias("apart"), F.min(F.struct("n", "id"))["id"].alias("least"))
    groups = saved(groups.withColumn("mixed", (F.col("apart") > SMALL) & (2 * F.col("apart") > F.col("size"))), "groups")
    mixed = groups.filter("mixed").select("centre", "size", "least")
    moved = look_up(near.select("centre", "id"), mixed, "centre", "size", F.col("id"), "inner", members.count())
    moved = saved(moved.filter("id <> least").select(F.col("least").alias("centre"), "id").distinct(), "mixed")
    links, open_pairs = _around_smallest(moved, sets, levels, percent)
    links = links.union(near.filter(~F.col("far")).select("centre", "id")).union(_verified(saved(open_pairs.distinct(), "open-pairs"), sets, percent))
    near = look_up(near, groups.filter("not mixed").select("centre", "size"), "centre", "size", F.col("id"), "left_semi", members.count())
    parts = near.select("centre", "id", "n", "far", (F.octet_length("apart") / 5).cast("long").alias("d"), F.posexplode("prefix").alias("at", "shingle"))
    parts = parts.withColumn("left", F.col("d") - F.col("at"))
    a, b = (parts.select("centre", "shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "far", "d", "left"))) for x in "ab")
    # Linked pairs share half of what their differences exceed the slack by; at the first shared one, so much must be left.
    beyond = F.col("d_a") + F.col("d_b") - F.floor((100 - percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    similar = (2 * F.least("left_a", "left_b") >= beyond) & (~F.col("far_b") | (F.col("id_a") < F.col("id_b")))
    pairs = a.filter("far_a").join(b, ["centre", "shingle"]).filter(similar & (F.col("id_a") != F.col("id_b")))
    pairs = pairs.select("centre", *(F.col(f"{c}_{x}").alias(f"{y}{x}") for c, y in (("id", ""), ("n", "n")) for x in "ab"))
    pairs = pairs.select("centre", "a", "b", "na", "nb").distinct()
    sides = [near.select("centre", F.col("id").alias(x), F.col("apart").alias(f"x{x}")) for x in "ab"]
    pairs = pairs.join(sides[0], ["centre", "a"]).join(sides[1], ["centre", "b"])
    found = pairs.select("a", "b", "na", "nb", "xa", "xb").mapInPandas(verify, "a long, b long")
    return links.union(found)


def _linked_classes(texts: DataFrame, words_each: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The prefixes of all ``texts``, the classes of equal shingle sets, and the links (a, b) between these classes."""
    levels = shingle_levels(texts, words_each)
    built = saved(prefixes(texts, levels, words_each, percent), "prefixes")
    full = built.filter("n > 0 and doc_id is not null")
    classes = full.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("matches").alias("matches"),
        F.first("centre").alias("centre"), F.first("prefix").alias("prefix"),
    )
    classes = saved(classes, "classes")
    parts = classes.select("id", "n", "matches", "centre", F.explode("prefix").alias("shingle"))
    held = parts.groupBy("shingle").agg(F.count("*").alias("size"), F.max(F.struct("centre", "id"))["id"].alias("middle"))
    held = saved(held.filter("size > 1").withColumn("holders", F.col("size")), "shared-shingles")
    common = look_up(parts.drop("centre"), held, "shingle", "size", F.col("id"), "inner", classes.count())
    common = saved(common, "common")

    few = common.filter(F.col("holders") <= SMALL).select("shingle", "id", "n", "matches")
    a, b = (few.select("shingle", F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("matches").alias(f"m{x}")) for x in "ab")
    pairs = a.join(b, "shingle").filter((F.col("a") < F.col("b")) & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("met"), F.min(F.least("ma", "mb")).alias("asked"))
    pairs = saved(pairs.filter("met >= asked").select("a", "b"), "pairs")
    members = common.filter(F.col("holders") > SMALL).filter("id <> middle").select(F.col("middle").alias("centre"), "id").distinct()
    members = saved(members, "members")

    ids = [pairs.select("a"), pairs.select("b"), members.select("centre"), members.select("id")]
    sets = _candidate_sets(texts, saved(ids[0].union(ids[1]).union(ids[2]).union(ids[3]).distinct().toDF("id"), "candidates"), words_each)
    links = saved(_verified(pairs, sets, percent).union(_around_centres(members, sets, levels, percent)), "verified")
    return built, classes, links


def near_duplicates(documents: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links of similar documents reach from each one.

    Two documents link when the Jaccard similarity of their sets of word n-grams reaches ``percent``. Documents
    with equal sets are one class, and only classes are compared. Shingles shared by few documents make candidate
    pairs, which need as many common prefix shingles as the less demanding side asks for; documents that share a
    frequent shingle are compared through a common centre. Every link between different texts is found, and no
    group is written out as all its pairs.

    Null, empty and blank texts have no shingles and link with nothing. Rows with a null id are left alone, with a
    null component. Rows repeated with the same id are one document.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with short_batches(documents.sparkSession):
        built, classes, links = _linked_classes(texts, words_each, percent)
    groups = linked_groups(links)
    classes = classes.select("digest", "id", F.col("copies").alias("size")).join(groups, "id", "left")
    classes = saved(classes.select("digest", "size", F.coalesce("group", "id").alias("component")), "components")
    found = look_up(built.select("doc_id", "n", "digest"), classes, "digest", "size", F.col("doc_id"), "left", built.count())
    component = F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """``documents`` with one document, the smallest id, of each group of near duplicates, all columns unchanged."""
    judged = near_duplicates(documents, id_col=id_col, **options)
    gone = saved(judged.filter("doc_id <> component_id").select(F.col("doc_id").alias("_gone_id")).distinct(), "near-copies")
    return documents.join(gone, documents[id_col] == gone["_gone_id"], "left_anti")
