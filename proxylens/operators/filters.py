"""Row filters over log lines: leaving out own traffic and re-delivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxylens.functions import columns as C


def exclude_containing(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """Drops lines holding ``token`` anywhere (header, user, url or any field).

    The test is a case-sensitive substring test on code points.
    """
    return lines.filter(~F.col(line_col).contains(F.lit(token)))


def keep_containing(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """The complement of ``exclude_containing``: only lines holding ``token``."""
    return lines.filter(F.col(line_col).contains(F.lit(token)))


def exclude_matching(lines: DataFrame, pattern: str, line_col: str = "line") -> DataFrame:
    """Drops lines that ``pattern`` matches in full, and null lines (see ``full_match``)."""
    return lines.filter(F.col(line_col).isNotNull() & ~C.full_match(line_col, pattern))


#: A field that names a person or machine, up to the end of its value (a line cut short may end in one).
PERSONAL_FIELD = r'[ \t](?:srcip|user)="([^"]*)'


def pseudonymise(lines: DataFrame, secret: str, line_col: str = "line") -> DataFrame:
    """Replaces client addresses and user names by the SHA-256 (64 hex digits) of ``secret`` and the value.

    Equal values get equal pseudonyms everywhere, also across fields; empty values stay empty. All other text stays
    as it is. A secret keeps outsiders from trying out all addresses, so keep it apart from the log.
    """
    line = F.col(line_col)
    between = F.split(line, PERSONAL_FIELD, -1)
    whole = F.regexp_extract_all(line, F.lit(PERSONAL_FIELD), 0)
    values = F.regexp_extract_all(line, F.lit(PERSONAL_FIELD), 1)
    hidden = lambda value: F.when(value == "", value).otherwise(F.sha2(F.concat(F.lit(secret), value).cast("binary"), 256))
    fields = F.transform(
        F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(between, 2, F.size(whole)).alias("after")),
        lambda f: F.concat(F.left(f["whole"], F.length(f["whole"]) - F.length(f["value"])), hidden(f["value"]), f["after"]),
    )
    changed = F.when(line.rlike(PERSONAL_FIELD), F.concat(between[0], F.array_join(fields, ""))).otherwise(line)
    return lines.withColumn(line_col, changed)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per file line: re-delivered copies are equal in every column.

    Comparing whole rows needs no sort, and each task drops its own copies
    before the shuffle.
    """
    return lines.distinct()
