"""Toxicity scores learned from confirmed toxic texts and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from proxylens.llm.shared import saved

#: Confirmed toxic texts that the classifier is fitted on, at most, if the caller names no other bound.
TOXIC_TEXTS = 4_000
#: Unlabelled texts that one task fits a classifier on; all of them are used, and the classifiers averaged.
TEXTS_PER_FIT = 16_000
#: Slots for hashed features.
SLOTS = 1 << 20
#: A feature counts as evidence from this many confirmed toxic texts on, if it is this many times as common there.
LEAST_TEXTS, LEAST_LIFT = 4, 3.0
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Slots of a word and of its first four to six letters, which catch its other forms."""
    parts = [f"={word}", *(f"^{word[:n]}" for n in (4, 5, 6) if len(word) >= n)]
    return [crc32(x.encode("utf-8", "replace")) % SLOTS for x in parts]


def text_features(text: str | None) -> np.ndarray:
    """The distinct slots of a whole text."""
    return np.unique(np.array([s for w in set(WORD.findall((text or "").lower())) for s in word_features(w)], np.int32))


@dataclass
class ToxicityModel:
    """A linear classifier over hashed words: weights of the slots that carry evidence, and the bias."""

    weights: dict[int, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        if len(self.known) > 200_000:  # a bounded memory of words already weighed
            self.known.clear()
        weight = self.known[word] = sum(self.weights.get(s, 0.0) for s in set(word_features(word)))
        return weight

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; features that words share count once per word."""
        total, known = self.bias, self.known
        for word in set(WORD.findall((text or "").lower())):
            weight = known.get(word)
            total += self.word_weight(word) if weight is None else weight
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_non_negative(slots: np.ndarray, places: list[np.ndarray], toxic: np.ndarray, prior: float, rounds: int = 300, rate: float = 0.1, sparse: float = 2e-4) -> ToxicityModel:
    """Minimises the non-negative risk prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)), logistic loss.

    ``slots`` carry evidence, ``places`` says for each text which of them it has, and ``toxic`` whether the text is
    confirmed. ``prior`` is the share of toxic texts in unlabelled text. Where the bracket falls below zero, its
    gradient is turned round, which keeps the classifier from learning the unlabelled texts by heart. Soft
    thresholding sets weights without evidence to zero, so long texts do not gather noise.
    """
    base = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    if not len(slots) or toxic.all():
        return ToxicityModel({}, float(base))
    rows, columns = np.repeat(np.arange(len(places)), [len(x) for x in places]), np.concatenate(places)
    share = np.where(toxic, prior / toxic.sum(), 1 / (~toxic).sum())
    weights, bias, speed, speed_b = np.zeros(len(slots)), base, np.full(len(slots), 1e-8), 1e-8
    for _ in range(rounds):
        z = bias + np.bincount(rows, weights[columns], len(places))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        negative_risk = np.where(toxic, -share, share) @ np.logaddexp(0, z)
        pull = np.where(toxic, -share, share) * p  # of the bracket
        slope = np.where(toxic, share * (p - 1), 0) + pull if negative_risk >= 0 else -pull
        grad, grad_b = np.bincount(columns, slope[rows], len(slots)), slope.sum()
        speed, speed_b = speed + grad**2, speed_b + grad_b**2
        step = rate / np.sqrt(speed)
        weights = weights - step * grad
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparse, 0)
        bias -= rate * grad_b / np.sqrt(speed_b)
    found = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(slots[found].tolist(), weights[found].tolist())), float(bias))


class SlotFinder:
    """Finds which of ``slots`` a text has, by their places in that list."""

    def __init__(self, slots: np.ndarray):
        self.places = {s: i for i, s in enumerate(slots.tolist())}
        self.known: dict[str, tuple[int, ...]] = {}

    def look_up(self, word: str) -> tuple[int, ...]:
        if len(self.known) > 200_000:  # a bounded memory of words already looked up
            self.known.clear()
        found = self.known[word] = tuple(self.places[s] for s in word_features(word) if s in self.places)
        return found

    def find(self, text: str | None) -> np.ndarray:
        found, known = set(), self.known
        for word in set(WORD.findall((text or "").lower())):
            places = known.get(word)
            found.update(self.look_up(word) if places is None else places)
        return np.array(sorted(found), np.int32)


def common_slots(toxic: DataFrame) -> np.ndarray:
    """Slots that at least ``LEAST_TEXTS`` of the confirmed ``toxic`` (text) have, with their counts, in order."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"slot": text_features(text)})

    counts = toxic.mapInPandas(features, "slot int").groupBy("slot").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_TEXTS)
    return counts.orderBy("slot").toPandas().to_numpy(np.int64)  # fewer than SLOTS rows


def count_slots(texts: DataFrame, slots: np.ndarray) -> np.ndarray:
    """How many of all ``texts`` (text) have each of ``slots``."""
    shared = texts.sparkSession.sparkContext.broadcast(slots)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, counts = SlotFinder(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[finder.find(text)] += 1
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"place": found, "n": counts[found]})

    rows = texts.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(slots), np.int64)
    totals[rows["place"].to_numpy(np.int64)] = rows["n"]
    return totals


def find_evidence(texts: DataFrame, slots: np.ndarray) -> DataFrame:
    """``part, places``: which of ``slots`` each of ``texts`` (part, text) has, as packed 32-bit integers."""
    shared = texts.sparkSession.sparkContext.broadcast(slots)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = SlotFinder(shared.value)
        for batch in batches:
            yield pd.DataFrame({"part": batch["part"], "places": [finder.find(x).tobytes() for x in batch["text"]]})

    return texts.select("part", "text").mapInPandas(find, "part long, places binary")


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_toxic: int = TOXIC_TEXTS) -> ToxicityModel:
    """Fits the classifier on ``labels`` (the id, ``toxic``) whose value is 1, and on all ``documents`` as unlabelled.

    About ``most_toxic`` confirmed texts, chosen by a hash of their ids, are taken at most. The unlabelled texts are
    dealt into parts by a hash of id and text. Each part is fitted against the same confirmed texts, and the weights
    are averaged, so every text counts and no task or driver holds them all. The share of toxic texts is that among all
    labelled rows.

    Rows of ``labels`` with a null id or label are left out, and of repeated ids one counts. Null texts are empty.
    Repeated documents count each time as unlabelled text, but once as a confirmed one, by the smallest text of the id.
    Without confirmed texts every document gets the same low score.
    """
    known = labels.filter("toxic is not null").select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic")).filter("_id is not null")
    known = known.groupBy("_id").agg(F.max("toxic").alias("toxic"))
    total, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = n_toxic / max(total, 1)
    turn = F.pmod(F.xxhash64("_id", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    ids = known.filter("toxic = 1").filter(turn < most_toxic / max(n_toxic, 1)).select("_id")
    texts = documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    confirmed = texts.join(F.broadcast(ids), "_id").groupBy("_id").agg(F.min("text").alias("text"))  # at most most_toxic ids
    confirmed = saved(confirmed.select(F.lit(0).cast("long").alias("part"), "text"), "toxic-texts")

    candidates, n_texts = common_slots(confirmed), documents.count()
    if not len(candidates):
        return fit_non_negative(candidates, [], np.zeros(0, bool), prior)
    lifted = candidates[:, 1] * n_texts >= LEAST_LIFT * confirmed.count() * count_slots(texts, candidates[:, 0])
    slots = candidates[lifted, 0]
    toxic = [np.frombuffer(x, np.int32) for x in find_evidence(confirmed, slots).toPandas()["places"]]
    shared = documents.sparkSession.sparkContext.broadcast((slots, toxic))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        slots, toxic = shared.value
        places = toxic + [np.frombuffer(x, np.int32) for x in part["places"]]
        model = fit_non_negative(slots, places, np.arange(len(places)) < len(toxic), prior)
        return pd.DataFrame({"slot": [-1, *model.weights], "weight": [model.bias, *model.weights.values()]})

    parts = -(-n_texts // TEXTS_PER_FIT)
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("_id", "text"), F.lit(parts)))
    fitted = saved(find_evidence(dealt, slots).groupBy("part").applyInPandas(fit, "slot long, weight double"), "toxicity-fits")
    n_fits = fitted.filter("slot = -1").count()
    weights = {r["slot"]: r["weight"] / n_fits for r in fitted.groupBy("slot").agg(F.sum("weight").alias("weight")).collect()}  # fewer than SLOTS
    bias = weights.pop(-1)
    return ToxicityModel(weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``documents`` with a column ``name``: the probability that the whole text is toxic.

    Null and empty texts score too, repeated rows get equal scores, and all other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(x) for x in texts], dtype="float64")

    return documents.withColumn(name, score(F.col(text_col)))


def without_toxic(documents: DataFrame, labels: DataFrame, most: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` whose score stays below ``most``, all columns unchanged."""
    model = train_toxicity(documents, labels, id_col, text_col)
    return score_toxicity(documents, model, text_col, "_toxicity").filter(F.col("_toxicity") < most).drop("_toxicity")
