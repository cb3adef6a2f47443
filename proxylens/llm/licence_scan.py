"""Licence notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from proxylens.llm.shared import BETWEEN_WORDS, plain_words

#: Creative Commons licences by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Creative Commons versions and what follows the number in a licence's name.
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
#: Licences that are mostly named, not quoted.
NAMED = {
    "MIT": "MIT License", "Apache-2.0": "Apache License 2.0", "BSD": "BSD License", "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "MPL-2.0": "Mozilla Public License 2.0", "EPL-2.0": "Eclipse Public License 2.0",
    "Zlib": "zlib License", "BSL-1.0": "Boost Software License 1.0", "Artistic-2.0": "Artistic License 2.0", "Unlicense": "Unlicense",
    "GPL-2.0": "GPL v2", "GPL-3.0": "GPL v3", "LGPL-2.1": "LGPL v2.1", "LGPL-3.0": "LGPL v3", "AGPL-3.0": "AGPL v3",
}
#: GNU licences by their full names, with the versions in use.
GNU = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
#: First lines and telling sentences of the licences' own texts.
TEXTS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
)
#: Name and text of common licence notices.
TEMPLATES = (
    *TEXTS,
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
    *((k, f"{how} under the {name}.") for k, name in NAMED.items() for how in ("Released", "Licensed", "Distributed")),
    *((k, f"SPDX-License-Identifier: {k}") for k in (*NAMED, "CC0-1.0")),
    *((f"CC-{k}-{v}", f"Licensed under CC {k} {v}.") for k in CREATIVE_COMMONS for v in COMMONS_VERSIONS),
    *((f"CC-{k}-{v}", f"SPDX-License-Identifier: CC-{k}-{v}") for k in CREATIVE_COMMONS for v in COMMONS_VERSIONS),
    *((f"CC-{k}-{v}", f"This work is licensed under a Creative Commons {name} {v} {kind} License.") for k, name in CREATIVE_COMMONS.items() for v, kind in COMMONS_VERSIONS.items()),
    *((k, f"This work is licensed under the GNU {name}.") for k, (name, _) in GNU.items()),
    *((f"{k}-{v if '.' in v else v + '.0'}", f"This work is licensed under the GNU {name}, version {v}.") for k, (name, versions) in GNU.items() for v in versions),
    *((k, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.") for k, (name, _) in GNU.items()),
)


def spelled(text: str) -> Column:
    """The words of a column, with "licence" spelled as "license"."""
    return plain_words(F.replace(F.lower(text), F.lit("licence"), F.lit("license")))


def bigrams(table: DataFrame, text: str) -> DataFrame:
    """``table`` with a row for each pair of neighbouring words of ``text``: its hash ``pair``, and their number ``n``."""
    words = table.withColumn("_words", spelled(text)).select("*", F.posexplode("_words").alias("_at", "_word"))
    after = F.get("_words", F.col("_at") + 1)
    return words.filter(after.isNotNull()).select(*table.columns, F.xxhash64("_word", after).alias("pair"), (F.size("_words") - 1).alias("n"))


def template_pairs(text: str, least: float) -> tuple[list[str], list[str], list[str], int]:
    """The pairs of words of a template, those of which any match holds at least one, those with numbers, and the count.

    A Dice coefficient of ``least`` needs m * least / (2 - least) shared pairs of m, so one more than may be missing
    cannot all be missing. The longest are taken, because they are rare in other text.
    """
    words = [w for w in re.split(BETWEEN_WORDS, text.lower().replace("licence", "license")) if w]
    every = [f"{a} {b}" for a, b in zip(words, words[1:])]
    pairs = sorted(dict.fromkeys(every), key=len, reverse=True)
    needed = math.ceil(len(every) * least / (2 - least) - 1e-9)
    return pairs, pairs[: len(pairs) - needed + 1], [pair for pair in pairs if re.search("[0-9]", pair)], len(every)


def licence_passages(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages that match a licence template: ``doc_id, licence, dice, passage``, the best template of each.

    Sentences, and the lines of sentences that run over several, are compared with the templates by the Dice
    coefficient of their word bigrams, 2 * shared / (passage + template); "licence" and "license" are one word. Passages
    too short to reach ``least`` with a template are not compared with it, nor, as a whole, are those too long. Longer
    ones are compared by windows of the template's length, so notices inside longer sentences are found too. All of a
    template's numbers must be there: a version without a template is not taken for another one. Null and empty texts have no passages. Repeated rows are reported once.
    """
    spark = documents.sparkSession
    rows = [(k, name, *template_pairs(text, least)) for k, (name, text) in enumerate(templates)]
    known = spark.createDataFrame(rows, "template int, licence string, known array<string>, telling array<string>, numbers array<string>, m int")
    telling = known.select("template", "m", F.explode("telling").alias("both")).withColumn("both", F.split("both", " "))
    # Of n and m pairs at most the smaller number is shared, so n must lie between these bounds.
    shortest, longest = F.ceil(F.col("m") * F.lit(least / (2 - least)) - 1e-9), F.floor(F.col("m") * F.lit((2 - least) / least) + 1e-9)
    telling = telling.select("template", F.xxhash64(F.col("both")[0], F.col("both")[1]).alias("pair"), shortest.alias("shortest"))
    sentences = documents.select(F.col(id_col).alias("doc_id"), F.explode(F.split(F.col(text_col), r"(?:[.!?]|(?<![Ii]dentifier):)\s+")).alias("sentence"))
    lines = F.when(F.col("sentence").contains("\n"), F.concat(F.array("sentence"), F.split("sentence", "\n"))).otherwise(F.array("sentence"))
    passages = bigrams(sentences.select("doc_id", F.explode(lines).alias("passage")), "passage")
    # Both broadcast tables are as small as the list of templates.
    met = passages.join(F.broadcast(telling), "pair").filter("n >= shortest")
    met = met.select("doc_id", "passage", "template").distinct().join(F.broadcast(known), "template")
    met = met.withColumn("words", spelled("passage")).withColumn("n", F.size("words") - 1)
    pairs = F.zip_with(F.slice("words", 1, F.col("n")), F.slice("words", 2, F.col("n")), lambda a, b: F.concat_ws(" ", a, b))
    met = met.select("doc_id", "passage", "licence", "known", "numbers", "m", F.explode(F.array(pairs)).alias("pairs"))

    def dice(part: Column) -> Column:
        alike = 2 * F.size(F.array_intersect(part, F.col("known"))) / (F.size(part) + F.col("m"))
        return F.when(F.size(F.array_except("numbers", part)) == 0, alike)

    starts = F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda i: F.array_contains("known", F.get("pairs", i - 1)))
    inside = F.array_max(F.transform(starts, lambda i: dice(F.slice("pairs", i, F.col("m")))))
    whole = F.when(F.size("pairs") <= longest, dice(F.col("pairs")))
    closest = F.when(whole >= least, whole).otherwise(inside)
    close = met.select("doc_id", "passage", "licence", F.explode(F.array(closest)).alias("dice")).filter(F.col("dice") >= least)
    best = close.groupBy("doc_id", "passage").agg(F.max(F.struct("dice", "licence")).alias("best"))
    return best.select("doc_id", "best.licence", "best.dice", "passage")


def document_licences(documents: DataFrame, **options: object) -> DataFrame:
    """``doc_id, licences, dice``: the licences that each document names, with its closest match."""
    passages = licence_passages(documents, **options)
    return passages.groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("dice").alias("dice"))
