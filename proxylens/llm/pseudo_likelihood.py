"""Language-model scores: how well a small network predicts each word of a text from the words on both sides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from proxylens.llm.shared import saved

#: Frequent slots with a class of their own, and classes that the other slots share. The network predicts classes.
FREQUENT, CLASSES = 192, 63
PAD = FREQUENT + CLASSES
#: The network first predicts the group of a class, then the class among the ``GROUP`` ones of that group.
GROUP = 16
GROUPS = PAD // GROUP + 1
#: Slots by which words are dealt to classes, words seen on each side, and size of the hidden layer.
SLOTS, SIDE, HIDDEN = 1 << 16, 3, 32
#: The most frequent words, whose counts are broadcast; those of all others are joined.
COMMON = 1 << 15
#: Each round trains on every ``ROUNDS``-th word, beginning one word later than the round before: all words in all.
ROUNDS, BATCH = 2, 4096
Parameters = dict[str, np.ndarray]


def word_id(word: bytes) -> int:
    """64 bits that stand for a word; the last ones are its slot."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


class WordIds(dict):
    """Ids of words, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = word_id(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > 1_000_000:
            self.clear()
        words = text_words(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def vocabulary(texts: DataFrame) -> DataFrame:
    """``word, n``: the id of every word of the corpus and how often it occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text_words(text))
            if len(counts) > 500_000:
                yield pd.DataFrame({"word": [word_id(w) for w in counts], "n": list(counts.values())})
                counts.clear()
        yield pd.DataFrame({"word": np.array([word_id(w) for w in counts], np.int64), "n": np.array(list(counts.values()), np.int64)})

    counted = texts.select("text").mapInPandas(count, "word long, n long")
    return saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")


def slot_classes(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of each slot, and the logarithm of how many words of the corpus are in that class."""
    counted = words.groupBy(F.col("word").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.sum("n").alias("n")).collect()  # at most ``SLOTS`` rows
    counts = np.zeros(SLOTS, np.int64)
    for r in counted:
        counts[r["slot"]] = r["n"]
    classes = (FREQUENT + np.arange(SLOTS) % CLASSES).astype(np.uint8)
    classes[np.argsort(-counts, kind="stable")[:FREQUENT]] = np.arange(FREQUENT)
    return classes, np.log(np.maximum(np.bincount(classes, counts, PAD), 1))[classes]


def first_parameters(seed: int = 5) -> Parameters:
    """Small random weights: one table of word vectors for each place beside the predicted word, and the output layer."""
    dice = np.random.default_rng(seed)
    around = dice.normal(0, 0.1, (2 * SIDE, PAD + 1, HIDDEN))
    layer = lambda size: dice.normal(0, 0.1, (HIDDEN, size)).astype(np.float32)
    usual = np.zeros(GROUPS * GROUP, np.float32)
    usual[PAD:] = -1e9  # nothing to predict
    return {"around": around.astype(np.float32), "group": layer(GROUPS), "group_usual": np.zeros(GROUPS, np.float32), "out": layer(len(usual)), "usual": usual}


def padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in a row, with room between texts so that no window sees two of them, and the places of words."""
    gap = np.full(SIDE, PAD, np.uint8)
    row = np.concatenate([gap, *(x for text in texts for x in (text, gap))])
    lengths = np.array([len(x) for x in texts])
    starts = SIDE + np.cumsum(np.r_[0, lengths[:-1] + SIDE])
    return row, np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())


def by_group(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The order that puts the places ``at`` side by side if their tokens share a group, and where each group then lies."""
    groups = row[at] // GROUP
    order = np.argsort(groups, kind="stable")
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
    return order, [slice(a, b) for a, b in zip(np.r_[0, ends[:-1]], ends)]


def windows_at(p: Parameters, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens around the places ``at``, and the hidden layer there."""
    windows = np.stack([row[at + d] for d in range(-SIDE, SIDE + 1) if d])
    return windows, np.tanh(sum(table[w] for table, w in zip(p["around"], windows)))


def log_chances(hidden: np.ndarray, layer: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Log-probabilities of each output of ``layer``."""
    scores = hidden @ layer + usual
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def sums_by_token(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the ``rows`` that belong to each token."""
    order = np.argsort(tokens, kind="stable")
    used, first = np.unique(tokens[order], return_index=True)
    sums = np.zeros((PAD + 1, rows.shape[1]), rows.dtype)
    sums[used] = np.add.reduceat(rows[order], first)
    return sums


def train_on(p: Parameters, speeds: Parameters, row: np.ndarray, at: np.ndarray, rate: float = 0.1) -> None:
    """One step of adaptive gradient descent, in place."""
    order, parts = by_group(row, at)
    at = at[order]
    windows, hidden = windows_at(p, row, at)
    slopes = {"out": np.zeros_like(p["out"]), "usual": np.zeros_like(p["usual"])}

    def errors(logs: np.ndarray, right: np.ndarray) -> np.ndarray:
        error = np.exp(logs)
        error[np.arange(len(right)), right] -= 1
        return error / len(at)

    error = errors(log_chances(hidden, p["group"], p["group_usual"]), row[at] // GROUP)
    slopes |= {"group": hidden.T @ error, "group_usual": error.sum(0)}
    back = error @ p["group"].T
    for group, part in enumerate(parts):
        if part.start < part.stop:
            own = slice(group * GROUP, (group + 1) * GROUP)
            error = errors(log_chances(hidden[part], p["out"][:, own], p["usual"][own]), row[at[part]] % GROUP)
            slopes["out"][:, own], slopes["usual"][own] = hidden[part].T @ error, error.sum(0)
            back[part] += error @ p["out"][:, own].T
    back *= 1 - hidden**2
    slopes["around"] = np.stack([sums_by_token(w, back) for w in windows])
    for name, slope in slopes.items():
        speeds[name] += slope**2
        p[name] -= rate * slope / np.sqrt(speeds[name] + 1e-8)


def _sum_parts(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float64) for x in parts["weighted"])
    return pd.DataFrame({"pool": parts["pool"].iloc[:1] // 64, "part": parts["part"].iloc[:1], "n": [parts["n"].sum()], "weighted": [total.tobytes()]})


def train_network(tokens: DataFrame, rounds: int = ROUNDS) -> Parameters:
    """Trains on all texts: each task on its own, then the mean of all tasks, weighted by words, starts the next round."""
    p = first_parameters()
    schema = "pool long, part string, n long, weighted binary"
    for turn in range(rounds):
        start = tokens.sparkSession.sparkContext.broadcast(p)

        def train(batches: Iterator[pd.DataFrame], turn: int = turn, start: object = start) -> Iterator[pd.DataFrame]:
            own = {k: v.copy() for k, v in start.value.items()}
            speeds, n = {k: np.zeros_like(v) for k, v in own.items()}, 0
            for batch in batches:
                row, places = padded([np.frombuffer(x, np.uint8) for x in batch["tokens"]])
                places = np.random.default_rng(turn).permutation(places[turn::rounds])
                for i in range(0, len(places), BATCH):
                    train_on(own, speeds, row, places[i : i + BATCH])
                n += len(places)
            if n:
                pool = TaskContext.get().partitionId()
                yield pd.DataFrame([(pool, k, n, (v.astype(np.float64) * n).tobytes()) for k, v in own.items()], columns=["pool", "part", "n", "weighted"])

        parts = tokens.select("tokens").mapInPandas(train, schema)
        parts = parts.groupBy("part", F.floor(F.col("pool") / 64)).applyInPandas(_sum_parts, schema)
        for r in parts.groupBy("part").applyInPandas(_sum_parts, schema).collect():  # one row per layer
            p[r["part"]] = (np.frombuffer(r["weighted"], np.float64) / r["n"]).astype(np.float32).reshape(p[r["part"]].shape)
    return p


def text_scores(p: Parameters, texts: list[np.ndarray]) -> np.ndarray:
    """The summed log-probability of each text's words, each predicted from both sides."""
    row, places = padded(texts)
    logs = np.zeros(len(places) + 1)
    for i in range(0, len(places), BATCH):
        order, parts = by_group(row, places[i : i + BATCH])
        at = places[i : i + BATCH][order]
        hidden = windows_at(p, row, at)[1]
        found = log_chances(hidden, p["group"], p["group_usual"])[np.arange(len(at)), row[at] // GROUP]
        for group, part in enumerate(parts):
            if part.start < part.stop:
                own = slice(group * GROUP, (group + 1) * GROUP)
                inner = log_chances(hidden[part], p["out"][:, own], p["usual"][own])
                found[part] += inner[np.arange(len(inner)), row[at[part]] % GROUP]
        logs[i + order] = found
    ends = np.cumsum([len(x) for x in texts])
    summed = np.r_[0.0, np.cumsum(logs[:-1])]
    return summed[ends] - summed[np.r_[0, ends[:-1]]]


def score_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_probability, per_word``: the masked pseudo-likelihood of every whole text.

    A network with one hidden layer predicts the class of each word from three words on either side; within its class,
    a word is as likely as it is frequent in the corpus. The network is trained on the same documents, and every word
    of them is in the vocabulary. Each task trains on its own texts and the networks are averaged, so scores differ a
    little with how the texts are dealt to tasks. Null and empty texts have no words, the sum 0 and a null mean. Repeated rows are
    scored one by one.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = vocabulary(texts)
    frequent = words.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    common = sorted((r["word"], float(np.log(r["n"]))) for r in frequent) or [(0, 0.0)]
    tables = context.broadcast((*slot_classes(words), np.array([w for w, _ in common], np.int64), np.array([n for _, n in common])))
    kind = dict(texts.dtypes)["doc_id"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds()
        classes, sizes, common, logs = tables.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = known.of(text)
                slots, at = ids & (SLOTS - 1), np.minimum(np.searchsorted(common, ids), len(common) - 1)
                found = common[at] == ids
                rows.append((classes[slots].tobytes(), logs[at[found]].sum() - sizes[slots].sum(), ids[~found]))
            yield pd.DataFrame(rows, columns=["tokens", "within", "rare"]).assign(row=batch["row"], doc_id=batch["doc_id"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    tokens = saved(numbered.mapInPandas(encode, f"row long, doc_id {kind}, tokens binary, within double, rare array<long>"), "tokens")
    model = context.broadcast(train_network(tokens))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coded = [np.frombuffer(x, np.uint8) for x in batch["tokens"]]
            scores = text_scores(model.value, coded) + batch["within"]
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "n_words": [len(x) for x in coded], "known": scores})

    scored = tokens.select("row", "doc_id", "tokens", "within").mapInPandas(score, f"row long, doc_id {kind}, n_words long, known double")
    # No word here has more than one in ``COMMON`` of all rows, so the join has no hot keys.
    rare = tokens.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(F.sum(F.log("n")).alias("rare"))
    scored = scored.join(rare, "row", "left").withColumn("log_probability", F.col("known") + F.coalesce("rare", F.lit(0.0)))
    return scored.select("doc_id", "n_words", "log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")).alias("per_word"))
