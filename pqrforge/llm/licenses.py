"""Find licence notices in texts by comparing word bigrams with licence templates.

Passages and templates are normalised to lower-case words.  They match when the
Dice coefficient of their bigram sets reaches a threshold.  Passages are lines,
paragraphs and windows of a template's size that slide over the whole text.  A
text can only hold a match if it has most of the template's bigrams, so windows
are laid over the few texts that do.  Licences that share most of their words are
told apart passage by passage: one counts only where no other fits better.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import let

THRESHOLD = 0.8

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: The section that sets the AGPL apart from the GPL, whose text it shares otherwise.
AGPL_SECTION = """Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding
Source from a network server at no charge, through some standard or customary means of facilitating copying of software."""


def _gnu_notice(kind: str, version: str, work: str = "program") -> str:
    """The notice that the GNU licences ask for at the start of each file."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.")


#: Licences whose full texts are in the folder license_texts.
FULL_TEXTS = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")

#: Identifiers that files name after "SPDX-License-Identifier:".
SPDX_NAMES = {name: [name] for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0",
                                        "ISC", "MIT", "MPL-2.0")} | {
    name: [name, f"{name}-only", f"{name}-or-later"] for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")}

#: (licence, template): texts of licences and the notices that stand for them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("AGPL-3.0", AGPL_SECTION),
    ("AGPL-3.0", _gnu_notice("Affero General", "3")),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", _gnu_notice("General", "2")),
    ("GPL-3.0", _gnu_notice("General", "3")),
    ("ISC", ISC_TEXT),
    ("LGPL-2.1", _gnu_notice("Lesser General", "2.1", "library")),
    ("LGPL-3.0", _gnu_notice("Lesser General", "3", "library")),
    ("MIT", "Released under the MIT License."),
    ("MIT", MIT_TEXT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"SPDX-License-Identifier: {identifier}") for name, identifiers in SPDX_NAMES.items() for identifier in identifiers),
    *((name, files(__package__).joinpath("license_texts", f"{name}.txt").read_text()) for name in FULL_TEXTS),
]


def _normal(text: Column) -> Column:
    """Lower-case words with single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", " "))


def _bigrams(text: Column) -> Column:
    """The pairs of neighbouring words, as hashes, in their order."""
    return let(F.split(text, " "), lambda words: F.transform(
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.xxhash64(F.get(words, i), word)))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _dice(common: Column, one: Column, other: Column) -> Column:
    return 2 * common / (one + other)


def _own_score(own: Column, score: Column, rivals: Column, threshold: float) -> Column:
    """``score`` of a passage, or zero if a template of another licence fits the passage better."""
    return F.when((score >= threshold) & F.exists(rivals, lambda other: _dice(
        F.size(F.array_intersect(own, other)), F.size(own), F.size(other)) > score + 1e-9), 0.0).otherwise(score)


def _rivals(template: set[int], other: set[int], threshold: float) -> bool:
    """Whether one passage can reach the threshold with both templates.

    It has at least threshold / 2 * (n + size) bigrams of each, n being its own number, and
    n is at most (2 / threshold - 1) times the smaller size: the two must share the rest.
    """
    sizes = len(template) + len(other), min(len(template), len(other))
    return len(template & other) >= threshold / 2 * sizes[0] - (1 - threshold) * (2 / threshold - 1) * sizes[1] - 1e-9


def _best_window(bigrams: Column, wanted: Column, rivals: Column, length: Column, step: Column, threshold: float) -> Column:
    """(-score, start) of the best window of ``length`` bigrams; the first of equal ones.

    Windows ``step`` apart come first.  A shift by one bigram brings at most one new
    common bigram, which bounds the scores in between: only where these could be the
    best are all windows compared.
    """
    def compared(start: Column) -> Column:
        return let(F.array_distinct(F.slice(bigrams, start + 1, length)), lambda own: let(
            F.size(F.array_intersect(own, wanted)), lambda common: F.struct(
                _own_score(own, _dice(common, F.size(own), F.size(wanted)), rivals, threshold).alias("score"),
                _dice(common + step - 1, F.greatest(F.size(own) - step + 1, F.lit(0)), F.size(wanted)).alias("bound"),
                start.alias("start"))))

    last = F.size(bigrams) - 1
    # A best window can start with a common bigram: where every start is tried, others need no look.
    starts = F.filter(F.sequence(F.lit(0), last, step),
                      lambda at: (step > 1) | F.array_contains(wanted, F.get(bigrams, at)))
    return let(F.transform(starts, compared), lambda coarse: let(
        F.greatest(F.array_max(F.transform(coarse, lambda c: c["score"])), F.lit(threshold)), lambda least: F.array_min(F.transform(
            F.flatten(F.transform(F.filter(coarse, lambda c: c["bound"] >= least - 1e-9), lambda c: F.when(
                step == 1, F.array(c)).otherwise(F.transform(
                    F.sequence(c["start"], F.least(c["start"] + step - 1, last)), compared)))),
            lambda c: F.struct((-c["score"]).alias("cost"), c["start"].alias("start"))))))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licences named anywhere in each text, whatever its lines and paragraphs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per document and licence with the best ``score`` (Dice coefficient) and the
    ``passage`` that has it, in normalised words; of equal ones that start at different
    places, the same one in every run.  A passage that fits another licence better does
    not count, so a notice gives its own licence only.  Texts without a licence, null and
    empty ones have no rows.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates or TEMPLATES, "license string, template string") \
        .select("license", _bigrams(_one_line(_normal(F.col("template")))).alias("all")) \
        .select("license", F.size("all").alias("length"), F.array_distinct("all").alias("wanted")).filter("length > 0")
    rows = known.collect()
    sets = [set(row.wanted) for row in rows]
    known = spark.createDataFrame([(*row, [other.wanted for other, theirs in zip(rows, sets) if other.license != row.license
                                           and _rivals(mine, theirs, threshold)]) for row, mine in zip(rows, sets)],
                                  "license string, length int, wanted array<long>, rivals array<array<long>>")
    hashes = ",".join(f"{h}L" if h > -(1 << 63) else "-9223372036854775807L - 1L" for h in sorted(set().union(*sets)))
    # A match has i common bigrams of n wanted and at least i own: 2i / (n + i) reaches the threshold.
    known = known.withColumn("least", F.ceil(threshold / (2 - threshold) * F.size("wanted") - 1e-9).cast("int")) \
        .withColumn("step", F.greatest(F.lit(1), F.floor(F.col("length") / 64)).cast("int"))

    # Text and bigrams leave the explosion together, so each is computed once.
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long"), F.explode(F.array(_normal(F.col("text")))).alias("text")) \
        .select("doc_id", "text", F.explode(F.array(_bigrams(_one_line(F.col("text"))))).alias("bigrams")) \
        .select("*", F.explode(F.array(F.array_distinct(F.expr(f"filter(bigrams, b -> b in ({hashes}))")))).alias("seen"))
    near = texts.join(F.broadcast(known), (F.size("seen") >= F.col("least"))
                      & (F.size(F.array_intersect("seen", "wanted")) >= F.col("least")))

    def scored(passage: Column) -> Column:
        return let(F.array_distinct(_bigrams(passage)), lambda own: F.struct((-_own_score(own, _dice(
            F.size(F.array_intersect(own, F.col("wanted"))), F.size(own), F.size("wanted")), F.col("rivals"), threshold)).alias("cost"),
            passage.alias("passage")))

    parts = F.filter(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), F.array("text")),
                     lambda p: _spaces(p).between(F.col("least"), F.ceil(F.col("length") * 2 * (2 - threshold) / threshold)))
    window = let(_best_window(F.col("bigrams"), F.col("wanted"), F.col("rivals"), F.col("length"), F.col("step"), threshold), lambda w: F.struct(
        w["cost"].alias("cost"), F.array_join(F.slice(F.split(_one_line(F.col("text")), " "), w["start"] + 1, F.col("length") + 1), " ").alias("passage")))
    best = F.array_min(F.concat(F.array(window), F.transform(F.transform(parts, _one_line), scored)))
    return near.select("doc_id", "license", best.alias("best")).filter(F.col("best.cost") <= -threshold) \
        .groupBy("doc_id", "license").agg(F.min("best").alias("best")) \
        .select("doc_id", "license", (-F.col("best.cost")).alias("score"), F.col("best.passage").alias("passage"))
