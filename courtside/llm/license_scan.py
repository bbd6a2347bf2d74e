"""Licences of files by TF-IDF cosine to licence texts, inherited down the folders.

A file that speaks of a licence is compared whole, by paragraph, by line and by
sentence with full licence texts, headers and short forms, as sparse TF-IDF vectors.
A file that states no licence takes that of the nearest folder above it that has a
licence file.  Only Spark's own functions are used.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files as resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names by which notices call a licence, besides its SPDX identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["the CC0 1.0 Universal licence"],
} | {f"CC-{code}-4.0": [f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"] for code, name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
PHRASES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.",
           "This file is subject to the terms of {}.", "Redistribution and use are permitted under {}."]


def _forms(license: str) -> list[str]:
    """The short forms of a licence and, where the package has it, its full text."""
    text = resources("courtside.llm").joinpath("licenses", f"{license}.txt")
    return [phrase.format(name) for name in [license, *NAMES[license]] for phrase in PHRASES] + (
        [text.read_text("utf-8")] if text.is_file() else [])


TEMPLATES = {license: _forms(license) for license in NAMES}
TEMPLATES["CC0-1.0"].append("Dedicated to the public domain under the CC0 1.0 Universal licence.")
MENTION = "(?i)licen[cs]|copyright|public domain|redistribution and use|permission is hereby granted"
#: Words that state a licence, known or not.
STATED = (r"(?i)licen[cs]ed under|(released|distributed|available) under|licen[cs]e-identifier|under the terms of"
          "|to the terms of|redistribution and use|permission is hereby granted|all rights reserved|public domain")
SPDX = r"(?i)SPDX-License-Identifier:[\s(]*([A-Za-z0-9.-]+?)(-only|-or-later|\+)?(?![A-Za-z0-9.+-])"
#: Numbers that a notice gives as a licence's version or number of clauses.
VERSIONS = [r"(?i)(?:version|licen[cs]e|GPL|MPL|Apache|CC0|BY(?:-[A-Z]{2})*|International|Attribution[a-z-]*)"
            r"[\s,v-]*([0-9]+(?:\.[0-9]+)?)(?![0-9])", r"(?i)([0-9])-clause"]
#: A sentence that says what a licence is not, and the length up to which a notice counts as one.
DENIED, SENTENCE = r"(?i)\b(do|does|is|are|was|were|will|may|must) not\b|n't\b|\b(never|no longer|cannot)\b", 300
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
LEAST = 0.6


def _right_version(part, license, templates: dict[str, list[str]]):
    """Whether a notice that names versions names that of the licence, as in Apache-2.0 or BSD-3-Clause."""
    named = F.concat(*[F.regexp_extract_all(part, F.lit(pattern), F.lit(1)) for pattern in VERSIONS])
    own = {name: re.search(r"[0-9]+(\.[0-9]+)?", name.removeprefix("CC0")) for name in templates}
    accepted = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for name, found in own.items()
                              if found for x in (name, [found[0], found[0].removesuffix(".0")])))
    return (F.size(named) == 0) | accepted[license].isNull() | F.arrays_overlap(named, accepted[license])


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _folders(path):
    """All folders above a path, the root "" included."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def template_weights(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """(license, form, term, weight, idf): unit TF-IDF vectors, whose number the templates bound."""
    rows = [(license, k, text) for license, texts in templates.items() for k, text in enumerate(texts)]
    terms = spark.createDataFrame(rows, "license string, form int, notice string").select(
        "license", "form", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("license", "form", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    # A term's weight depends on how many licences use it, not on how many forms they have.
    idf = terms.groupBy("term").agg(
        (F.log((1 + len(templates)) / (1 + F.count_distinct("license"))) + 1).alias("idf"))
    raw = terms.join(idf, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = raw.groupBy("license", "form").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norm, ["license", "form"]).select(
        "license", "form", "term", (F.col("raw") / F.col("norm")).alias("weight"), "idf")


def file_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """(path, license, score, inherited_from) of every file (path, text).

    A file's licence is that of its most similar part, if the cosine is at least
    ``least``; ties go to the first name.  An SPDX identifier counts as a cosine of 1.
    ``inherited_from`` is the folder whose licence file gave it, null for a file's own.
    A notice that names a version is no match for other versions of its licence, and a
    sentence that denies a licence states none.
    A file that states an unknown licence has nulls and inherits nothing, and an unknown
    licence file hides those above it.  Null texts are empty, rows without a path are
    left out, a repeated path gives one row.
    """
    spark = files.sparkSession
    files = files.select("path", "text").where("path is not null")
    cuts = [F.array("text"), F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), F.split("text", "\n"), F.split("text", r"\n|(?<=[.;])\s+")]
    parts = files.where(F.col("text").rlike(MENTION)).select("path", F.explode(F.array_distinct(F.filter(
        F.concat(*cuts), lambda x: x.rlike(MENTION) & ~((F.length(x) < SENTENCE) & x.rlike(DENIED))))).alias("part")).withColumn("line", F.sha2("part", 256))
    weights = template_weights(spark, templates)
    unseen = float(math.log(1 + len(templates)) + 1)
    notices = parts.select("line", "part").dropDuplicates(["line"])
    terms = notices.select("line", F.explode(_terms(F.col("part"))).alias("term")).groupBy("line", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    idf = weights.select("term", "idf").distinct()
    valued = terms.join(F.broadcast(idf), "term", "left").withColumn("raw", F.col("tf") * F.coalesce("idf", F.lit(unseen)))
    norm = valued.groupBy("line").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    likeness = (valued.join(F.broadcast(weights.select("license", "form", "term", "weight")), "term")
                .groupBy("line", "license", "form").agg(F.sum(F.col("raw") * F.col("weight")).alias("dot"))
                .join(norm, "line").select("line", "license", F.round(F.col("dot") / F.col("norm"), 6).alias("score"))
                .where(F.col("score") >= least))
    known = F.create_map(*(F.lit(x) for name in templates for x in (name.lower(), name)))
    named = notices.select("line", known[F.lower(F.regexp_extract("part", SPDX, 1))].alias("license"),
                           F.lit(1.0).alias("score")).where("license is not null")
    unnamed = notices.where(F.col("part").rlike("(?i)SPDX-License-Identifier:")).select("line")
    likeness = (likeness.join(notices, "line").where(_right_version(F.col("part"), F.col("license"), templates))
                .select("line", "license", "score"))
    best = likeness.join(unnamed, "line", "left_anti").union(named).groupBy("line").agg(
        F.min(F.struct((-F.col("score")).alias("cost"), "license")).alias("best"))
    own = (parts.select("path", "line", F.col("part").rlike(STATED).alias("stated")).join(best, "line", "left")
           .groupBy("path").agg(F.min("best").alias("best"), F.max("stated").alias("stated"))
           .where("best is not null or stated"))
    granted = (own.where(F.col("path").rlike(LICENSE_FILE))
               .groupBy(F.regexp_replace("path", "/?[^/]*$", "").alias("folder")).agg(F.min("best").alias("granted")))
    paths = files.select("path").distinct()
    # Files of one folder inherit alike, so only folders are walked up.
    parent = F.regexp_replace("path", "/?[^/]*$", "").alias("parent")
    above = (paths.select(parent).distinct()
             .select("parent", F.explode(_folders(F.concat("parent", F.lit("/x")))).alias("folder"))
             .withColumn("folder", F.regexp_replace("folder", "^/", "")).distinct().join(granted, "folder")
             .groupBy("parent").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "granted")).alias("up")))
    return (paths.join(own, "path", "left").withColumn("parent", F.regexp_replace("path", "/?[^/]*$", ""))
            .join(above, "parent", "left")
            .withColumn("up", F.when(F.col("stated").isNull() & F.col("up.granted").isNotNull(), F.col("up"))).select(
                "path", F.coalesce("best.license", "up.granted.license").alias("license"),
                (-F.coalesce("best.cost", "up.granted.cost")).alias("score"), F.col("up.folder").alias("inherited_from")))
