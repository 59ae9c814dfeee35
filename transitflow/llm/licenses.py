"""Licences of files: notices matched to templates, and inherited from licence files above.

Every line, paragraph, header and licence file that can be a licence notice becomes a sparse TF-IDF
vector; its cosine with each template tells which licence it names. Files without a notice of their own take the licence
of the nearest folder above that has a licence file. Only DataFrame functions run.
"""

from __future__ import annotations

from math import log
from pkgutil import get_data

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.staging import staged

#: Licences with their whole text in the folder license_texts.
_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")

#: Short notices of common licences.
_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("proprietary", "All rights reserved"),
]

_GNU = """This {what} is free software{colon} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation; either version {version} of the License, or
(at your option) any later version."""

#: The usual headers of source files.
_HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *[(f"GPL-{v}.0", _GNU.format(what="program", colon=":", kind="", version=v)) for v in (2, 3)],
    *[(f"LGPL-{v}", _GNU.format(what="library", colon=";", kind="Lesser ", version=v.removesuffix(".0"))) for v in ("2.1", "3.0")],
]


def _templates() -> list[tuple[str, str]]:
    texts = [(name, get_data(__package__, f"license_texts/{name}").decode()) for name in _TEXTS]
    grants = [(name, text.split("\n\n")[0]) for name, text in texts if name == "MIT"]
    named = [*_TEXTS, "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0", "ISC", "Unlicense"]
    forms = [(name, name) for name in named] + [(name, f"{name}-{form}") for name in named if "GPL" in name for form in ("only", "or-later")]
    return [*_NOTICES, *[(name, f"SPDX-License-Identifier: {form}") for name, form in forms], *_HEADERS, *grants, *texts]


#: Licence and text. Texts of one line are compared with lines, all others with larger parts of files.
TEMPLATES = _templates()

_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
#: The comment that a file starts with, and what parts paragraphs: lines without letters and digits.
_HEADER = r"\A(?:[\x20\t]*+(?:#|//|/?\*|--|;|<!--)[^\n]*+\n?+)++"
_BLANK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_NOTICE = r"(?i)licen[sc]e|copyright|spdx|rights reserved"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), lambda t: t != "")


def _most_similar(parts: DataFrame, templates: DataFrame, least: float, covered: float = 0.0) -> DataFrame:
    """The best template of each `part`, by its `digest`: `digest`, `license` and `score` (cosine).

    Parts with fewer words than `covered` of a template's don't match it. Weights of terms come from
    the templates.
    """
    total = templates.count()
    words = templates.select("license", F.xxhash64("license", "text").alias("id"), F.explode(_terms(F.col("text"))).alias("term")).groupBy("license", "id", "term").agg(F.count(F.lit(1)).alias("n"))
    idf = words.groupBy("term").agg(F.log(F.lit((1.0 + total)) / F.count(F.lit(1))).alias("idf"))
    weights = words.join(idf, "term").withColumn("w", F.col("n") * F.col("idf"))
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"), F.sum("n").alias("words"))
    weights = weights.join(norms, "id").select("id", "license", "words", "term", (F.col("w") / F.col("norm")).alias("w"))

    terms = parts.select("digest", "part").dropDuplicates(["digest"]).select("digest", F.explode(_terms(F.col("part"))).alias("term")).groupBy("digest", "term").agg(F.count(F.lit(1)).alias("n"))
    own = terms.join(idf, "term", "left").withColumn("v", F.col("n") * F.coalesce("idf", F.lit(log(1.0 + total))))
    sizes = own.groupBy("digest").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("size"), F.sum("n").alias("length"))
    scores = own.join(weights, "term").groupBy("digest", "id", "license", "words").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    best = scores.join(sizes, "digest").where(F.col("length") >= covered * F.col("words")).select("digest", "license", (F.col("dot") / F.col("size")).alias("score")).where(F.col("score") >= least)
    return best.groupBy("digest").agg(F.max(F.struct("score", "license")).alias("best")).select("digest", "best.license", "best.score")


def match_notices(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """The best licence of each path that has a notice: `path`, `license`, `score` (cosine).

    Notices are the lines, paragraphs and headers of the whole text that speak of a licence, copyright
    or rights, and whole licence files. Equal ones are compared once, however many files have them. A
    match with a header or licence text goes before one of a single line, and reserved rights come last.
    """
    speaking = files.where(F.col("text").rlike(_NOTICE))
    notice = lambda x: x.rlike(_NOTICE)
    whole = F.when(F.col("path").rlike(_LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    blocks = F.concat(F.split("text", _BLANK), F.array(F.regexp_extract("text", _HEADER, 0)), whole)
    found = None
    for level, parts, chosen, covered in ((1, F.split("text", "\n"), ~F.contains(F.col("text"), F.lit("\n")), 0.0), (2, blocks, F.contains(F.col("text"), F.lit("\n")), 0.5)):
        notices = staged(speaking.select("path", F.explode(F.array_distinct(F.filter(parts, notice))).alias("part")).withColumn("digest", F.xxhash64("part")), "notices")
        best = notices.select("path", "digest").join(_most_similar(notices, templates.where(chosen), least, covered), "digest")
        rank = F.when(F.col("license") == "proprietary", 0).otherwise(level)
        best = best.select("path", F.struct(rank.alias("rank"), "score", "license").alias("best"))
        found = best if found is None else found.unionByName(best)
    return found.groupBy("path").agg(F.max("best").alias("best")).select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """Per path: `license`, `origin` (notice, inherited or none), `source_path` and `score`.

    A file named LICENSE, LICENCE or COPYING, with any ending, speaks for its folder and all below;
    the nearest one counts. Null texts have no notice, null paths are left out, and repeated paths
    give one row.
    """
    named = files.select("path", "text").where("path is not null")
    found = staged(match_notices(named, templates, least), "licenses")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    grants = found.where(F.col("path").rlike(_LICENSE_FILE)).select(folder.alias("above"), F.struct("path", "license", "score").alias("grant")).groupBy("above").agg(F.min("grant").alias("grant"))
    paths = named.select("path").distinct().withColumn("folder", folder)
    parts = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above"))
    nearest = above.join(grants, "above").groupBy("folder").agg(F.max_by("grant", F.length("above")).alias("grant"))
    return paths.join(found, "path", "left").join(nearest, "folder", "left").select(
        "path",
        F.coalesce("license", "grant.license").alias("license"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("grant").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("source_path"),
        F.coalesce("score", "grant.score").alias("score"),
    )
