"""Allow and block rules for URLs, applied by a sorted sweep over reversed host names."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from proxylens.llm.shared import saved

#: URLs that one sweep gets on average.
RANGE_ROWS = 100_000
SCHEMA = "page_id long, host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by U+0001: a domain's hosts share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def _sweep(urls: pd.DataFrame, rules: pd.DataFrame, default: str) -> Iterator[tuple]:
    """Walks URLs and rules in key order; ``open_rules`` holds the nested domains that contain the current key."""
    table = sorted(zip(rules["key"], rules["rule_path"], rules["rule"], rules["action"]))
    open_rules: list[tuple[str, str, str, str]] = []
    at = 0
    for key, path, page_id, host in sorted(zip(urls["key"], urls["path"], urls["page_id"], urls["host"]), key=lambda u: u[0]):
        while at < len(table) and table[at][0] <= key:
            while open_rules and not table[at][0].startswith(open_rules[-1][0]):
                open_rules.pop()
            open_rules.append(table[at])
            at += 1
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        fits = [r for r in open_rules if path.startswith(r[1])]
        _, _, rule, action = max(fits, key=lambda r: (len(r[2]), r[3] == "block", r[2]), default=(None, None, None, default))
        yield page_id, host, path, rule, action


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has ``host, path, action``. A rule fits its host and all subdomains when the URL's path starts with
    the rule's path; the longest host and path together win, and of repeated rules ``block``. URLs that no rule
    fits, also null ones and those without ``://``, get the verdict ``default`` and a null rule.

    Reversed host names turn a domain with its subdomains into one interval of keys. URLs are range-partitioned by
    key, path and id, so a host with very many pages covers several ranges. Each rule goes to the ranges that its
    interval meets, and each range is swept once in order, with the enclosing rules on a stack.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = saved(urls.withColumn("key", host_key(F.col("host"))), "urls")
    ranges = max(1, -(-urls.count() // RANGE_ROWS))
    urls = saved(urls.repartitionByRange(ranges, "key", "path", "page_id").withColumn("part", F.spark_partition_id()), "url-ranges")
    bounds = saved(urls.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")), "url-bounds")
    keyed = rules.select(host_key(F.lower("host")).alias("key"), F.col("path").alias("rule_path"), F.concat(F.lower("host"), "path").alias("rule"), "action")
    # One row per range: as small as the number of tasks.
    meets = (F.col("key") <= F.col("high")) & (F.concat("key", F.lit("\U0010ffff")) >= F.col("low"))
    dealt = keyed.distinct().join(F.broadcast(bounds), meets).drop("low", "high")

    def sweep(some_urls: pd.DataFrame, some_rules: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_sweep(some_urls, some_rules, default), columns=["page_id", "host", "path", "rule", "verdict"])

    return urls.groupBy("part").cogroup(dealt.groupBy("part")).applyInPandas(sweep, SCHEMA)
