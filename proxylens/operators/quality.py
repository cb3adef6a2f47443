"""What the strict report does with each line, for quarantine and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P

# Outcomes in the order they are tested; the first that applies wins.
OUTCOMES = ["excluded", "unmatched", "empty_domain", "unrankable_domain", "ranked"]


def classify_lines(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """Adds ``outcome`` and the strict ``domain`` (null unless the line parsed) to every line.

    The request pattern runs once, in a projection below a one-row generator,
    so filters on the outcome cannot be pushed down into a second run of it.
    Lines holding ``token`` skip the pattern altogether; a null line is
    ``unmatched``.
    """
    keep = [c for c in lines.columns]
    line = F.col(line_col)
    excluded = F.coalesce(line.contains(F.lit(token)), F.lit(False))
    packed = F.when(~excluded, C.packed_request(line, P.STRICT_REQUEST, full_match=False))
    staged = lines.select(*keep, excluded.alias("__excluded"), packed.alias("__packed"))
    matched = F.coalesce(F.col("__packed") != line, F.lit(False))
    url = C.unpack_request(F.col("__packed"))[2]
    domain = F.when(matched, C.url_domain(url))
    outcome = (
        F.when(F.col("__excluded"), "excluded")
        .when(~matched, "unmatched")
        .when(domain == "", "empty_domain")
        .when(C.rankable_domain(domain).isNull(), "unrankable_domain")
        .otherwise("ranked")
    )
    row = F.struct(outcome.alias("outcome"), F.when(~F.col("__excluded"), domain).alias("domain"))
    return staged.select(*keep, F.inline(F.array(row)))


def rejected_lines(lines: DataFrame, token: str, keep: list[str] | None = None) -> DataFrame:
    """Lines the strict report does not count, with the first reason that drops them."""
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    classified = classify_lines(lines, token)
    return classified.filter(F.col("outcome") != "ranked").select(*keep, F.col("outcome").alias("reason"))


def outcome_counts(lines: DataFrame, token: str) -> DataFrame:
    """Line count per outcome, all five outcomes present.

    One global aggregation with a conditional count per outcome (partial on
    every task) yields a single row, which ``stack`` turns into five.
    """
    classified = classify_lines(lines.select("line"), token)
    counts = classified.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, lines)")


def outcome_counts_by(lines: DataFrame, keys: dict, token: str) -> DataFrame:
    """Line count per key and outcome (only the outcomes that occur).

    ``keys`` maps output names to columns computed from each line. One
    aggregation with a partial step per task; a key holding most lines costs
    one row per task and outcome before the shuffle.
    """
    staged = lines.select(*[c.alias(k) for k, c in keys.items()], "line")
    classified = classify_lines(staged, token)
    return classified.groupBy(*keys, "outcome").agg(F.count(F.lit(1)).alias("lines"))
