"""Licence notices in texts: MinHash bands over overlapping windows retrieve templates, shingles verify them.

Every eight words, taken at every fourth word, form a window. The smallest of its word-pair hashes under
each of ``BANDS`` orders is looked up among those of all eight-word windows of the templates. A notice of
five words or more always has a window in the text whose pairs agree with one of its own to 4 in 7 at
least, so one band or more collides with a probability of 1 - (3 / 7) ** BANDS, over 0.9999; with the four words of
the shortest tags it is over 0.998. A template counts only if enough of its shingles occur near the window.

Whole licence texts and file headers are long and alike. Every run of five words of a document is looked up
among theirs, and a text counts if enough of its runs occur. Of texts of different licences that mostly share
their words, only those whose own words occur count. All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.decontaminate import normalised_words
from tripstack.sources.tables import read_table

#: Short notices that licences ask authors to put into their work, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: What authors call the licences when they write a notice of their own.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License v3.0", "AGPL-3.0 license"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-3-Clause": ("BSD 3-Clause license", "3-Clause BSD license"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "GPL-3.0": ("GNU General Public License v3.0", "GPL-3.0 license"),
    "MIT": ("MIT license",),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL-2.0 license"),
}
WORDINGS = ("licensed under the {}", "released under the {}", "distributed under the {}", "available under the {}", "the terms of the {}")


def notices() -> list[tuple[str, str]]:
    """Licences with the notices that stand for them: their own, common wordings, and SPDX tags."""
    named = [(name, wording.format(called)) for name, names in NAMES.items() for called in names for wording in WORDINGS]
    return [*TEMPLATES.items(), *named, *((name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES)]


#: The header that the GNU licences ask for in every file: licence, its name and its version.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should
have received a copy of the GNU {0} along with this program."""
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
WINDOW, STRIDE = 8, 4
BANDS = 12
SHINGLE_WORDS = 5
CONTAINED = 0.8
MOST_TEMPLATES = 10_000  # templates are broadcast; more than this is an error


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Licences with their whole texts and file headers; a licence may have several.

    Texts that differ from a stored one in little but the licence's name are made from it.
    """
    folder = files("tripstack.llm") / "licenses"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace(
        "GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC"
    )
    for name, part in (("CC-BY-4.0", ""), ("CC-BY-NC-4.0", "-NonCommercial")):
        texts[name] = texts["CC-BY-SA-4.0"].replace("-ShareAlike", part)
    return (*texts.items(), *((name, GNU_HEADER.format(*of)) for name, of in GNU_LICENSES.items()))


def _band_keys(texts: DataFrame, words: str, stride: int) -> DataFrame:
    """Each text once per window and band, with start, band and key, the smallest pair hash under the band's order.

    A text of one word has the hash of that word. The steps are plain columns, as Spark compiles these into
    one loop that reads the words in place, while a lambda function would copy the whole text for each window.
    """
    pairs = F.greatest(F.size(words) - 1, F.lit(1))
    last = F.greatest(pairs - (WINDOW - 1) + stride - 1, F.lit(0))
    windows = texts.where(F.size(words) > 0).withColumn("start", F.explode(F.sequence(F.lit(0), last, F.lit(stride))))

    def pair(i: int) -> Column:
        at = F.when(F.col("start") + i < pairs, F.col("start") + i).otherwise(F.col("start"))
        return F.xxhash64(F.get(words, at), F.get(words, at + 1))

    hashes = [f"pair_{i}" for i in range(WINDOW - 1)]
    windows = windows.withColumns({name: pair(i) for i, name in enumerate(hashes)})
    banded = windows.withColumn("band", F.explode(F.array(*map(F.lit, range(BANDS)))))
    return banded.withColumn("key", F.least(*(F.xxhash64(h, "band") for h in hashes))).drop(*hashes)


def _shingles(words: Column) -> Column:
    """Distinct runs of ``SHINGLE_WORDS`` words, or of as many as the notice has, as text."""
    size = F.least(F.size("notice"), F.lit(SHINGLE_WORDS))
    count = F.greatest(F.size(words) - size + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(words, i, size), " ")))


def _runs(texts: DataFrame) -> DataFrame:
    """Each text once per run of ``SHINGLE_WORDS`` words, with the run's hash as ``run``."""
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    each = texts.where(F.size("words") >= SHINGLE_WORDS).withColumn("start", F.explode(starts))
    return each.withColumn("run", F.xxhash64(*(F.get("words", F.col("start") + i) for i in range(SHINGLE_WORDS))))


def find_texts(documents: DataFrame, texts: tuple[tuple[str, str], ...]) -> DataFrame:
    """Licences of which a document holds a whole text or header: doc_id, license and contained, as in find_licenses."""
    rows = [(i, name, text) for i, (name, text) in enumerate(texts)]
    known = documents.sparkSession.createDataFrame(rows, "template int, license string, text string")
    known = _runs(known.select("template", "license", normalised_words(F.col("text")).alias("words")))
    index = known.groupBy("run").agg(F.collect_set("template").alias("templates"))
    whole = known.groupBy("template", "license").agg(F.collect_set("run").alias("expected"))
    docs = documents.select("doc_id", F.xxhash64("text").alias("content"), normalised_words(F.col("text")).alias("words"))
    hits = _runs(docs).select("doc_id", "content", "run").join(F.broadcast(index), "run")  # bounded by the licence texts
    found = hits.select("doc_id", "content", "run", F.explode("templates").alias("template")).groupBy(
        "doc_id", "content", "template"
    ).agg(F.collect_set("run").alias("found")).join(F.broadcast(whole), "template")
    found = found.withColumn("contained", F.size("found") / F.size("expected")).where(F.col("contained") >= CONTAINED)
    per = found.groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("license", "contained", "found", "expected")).alias("all")
    )

    def own(a: Column, b: Column) -> Column:
        """The share found of those runs of ``a`` that ``b`` lacks."""
        return F.size(F.array_except(a.found, b.expected)) / F.greatest(F.size(F.array_except(a.expected, b.expected)), F.lit(1))

    def explained(a: Column, b: Column) -> Column:
        mine, other = own(a, b), own(b, a)
        better = (other > mine) | ((other == mine) & (b.contained > a.contained))
        return (a.license != b.license) & (mine < 0.5) & better

    kept = F.filter("all", lambda a: ~F.exists("all", lambda b: explained(a, b)))
    return per.select("doc_id", F.explode(kept).alias("t")).select("doc_id", "t.license", "t.contained")


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per document and licence found: doc_id, license and the share of its shingles found (0.8 or more).

    ``templates`` are licences with short notices, any number for each; whole licence texts and file headers are always looked for.

    Notices are matched by words of letters and digits, A to Z in either case. Null and empty texts have
    none. Rows that share a doc_id give one row per licence. Templates without words are an error.
    """
    if len(templates) > MOST_TEMPLATES or not templates:
        raise ValueError(f"between 1 and {MOST_TEMPLATES} templates are needed")
    known = documents.sparkSession.createDataFrame(templates, "license string, text string")
    known = known.select("license", normalised_words(F.col("text")).alias("notice"))
    known = known.withColumn("shingles", _shingles(F.col("notice")))
    index = _band_keys(known, "notice", 1).select("band", "key", "license", "notice", "shingles").distinct()
    docs = documents.select("doc_id", normalised_words(F.col("text")).alias("words"))
    met = _band_keys(docs, "words", STRIDE).join(F.broadcast(index), ["band", "key"])  # at most MOST_TEMPLATES notices
    around = F.slice(
        "words", F.greatest(F.col("start") + 1 - F.size("notice"), F.lit(1)), 2 * F.size("notice") + WINDOW
    )
    share = F.size(F.array_intersect(_shingles(F.col("around")), F.col("shingles"))) / F.size("shingles")
    near = met.select("doc_id", "license", "notice", "shingles", around.alias("around"))
    # Filtering after the aggregate keeps the check of shingles off the rows that still hold whole texts.
    notices = near.groupBy("doc_id", "license").agg(F.max(share).alias("contained")).where(F.col("contained") >= CONTAINED)
    both = notices.unionByName(find_texts(documents, license_texts()))
    return both.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, texts and file headers in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"), notices())
