"""Corpus queries: each applies one operator to its whole table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from proxylens.llm import (
    decontaminate, exact_dedup, licence_scan, line_spread, main_text, mixing, ngram_join, pseudo_likelihood, repeated_spans,
    toxicity, url_rules, whitening,
)
from proxylens.sources.tables import read_table

#: Host, path and verdict of the URL rules in use.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the group's size and the digest of its text."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of 1.5 times the corpus that weighs sources 3, 1, 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the longest rule that fits it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontaminate.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a licence notice, with the licences they name."""
    return licence_scan.document_licences(read_table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that eight or more sources share."""
    return line_spread.without_shared_lines(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out quarter of ids."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity(documents, labels.filter(~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among documents that share nine tenths of their three-word runs."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), words_each=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all of them."""
    return pseudo_likelihood.score_texts(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions of largest variance, in units of their standard deviations."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without windows of 20 words that also start earlier, as counts and a digest."""
    outputs = {"kept_sha256": F.sha2(F.col("text").cast("binary"), 256)}
    return repeated_spans.without_repeats(read_table(spark, folder, "documents"), outputs=outputs)
