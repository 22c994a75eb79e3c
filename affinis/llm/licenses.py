"""Licence detection in file trees, with built-in functions only.

A file's licence is the template whose TF-IDF vector is closest, by cosine, to a
line of the file. A file without one inherits that of the nearest directory
above it that holds a licence file.

Most lines can't match any template. For each template, the few terms are found
without which a line stays under the threshold whatever else it holds, and only
lines with such a term are scored.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window, functions as F

#: Notices by which files and licence texts name a licence: SPDX identifier and wording.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
]
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
LEAST_COSINE = 0.75

_NOT_WORD = r"[^a-z0-9]+"


def _words(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def _needed(weights: dict[str, float], least: float) -> set[str]:
    """The heaviest terms, so many that the others alone give a cosine under ``least``."""
    left, needed = 1.0, set()
    for term, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        if left < least * least * 0.999:
            break
        needed.add(term)
        left -= weight * weight
    return needed


def detect(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of files (path, text) that hold a notice.

    Inverse document frequencies are those of all files. Of equally close
    templates the first identifier in the alphabet wins; a path that repeats is
    one file. Null texts hold nothing.
    """
    spark = files.sparkSession
    files = files.select("path", F.lower("text").alias("text")).where("path is not null and text is not null")
    vocabulary = sorted({w for _, text in templates for w in _words(text)})
    terms = F.array(*map(F.lit, vocabulary))
    # One row per vocabulary term, and the number of files.
    seen = dict(files.select(F.explode(F.array_append(
        F.array_intersect(F.split("text", _NOT_WORD), terms), F.lit(""))).alias("term")).groupBy("term").count().collect())
    total = seen.pop("", 0)
    rarity = {w: log((1 + total) / (1 + seen.get(w, 0))) + 1 for w in vocabulary}
    unseen = log(1 + total) + 1
    vectors, needed = [], set()
    for number, (name, text) in enumerate(templates):
        weights = {w: _words(text).count(w) * rarity[w] for w in _words(text)}
        size = sum(x * x for x in weights.values()) ** 0.5
        weights = {w: x / size for w, x in weights.items()}
        needed |= _needed(weights, least)
        vectors += [(number, name, w, x) for w, x in weights.items()]
    vectors = F.broadcast(spark.createDataFrame(vectors, "template int, licence string, term string, weight double"))
    rarity = F.broadcast(spark.createDataFrame(list(rarity.items()), "term string, rarity double"))

    lines = (files.where(F.arrays_overlap(F.split("text", _NOT_WORD), F.array(*map(F.lit, sorted(needed)))))
             .select("path", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
             .withColumn("words", F.array_remove(F.split("line", _NOT_WORD), ""))
             .where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(needed)))))
             .select("path", F.xxhash64("line").alias("line"), "words"))
    weighted = (lines.select("path", "line", F.explode("words").alias("term")).groupBy("path", "line", "term").count()
                .join(rarity, "term", "left")
                .withColumn("value", F.col("count") * F.coalesce("rarity", F.lit(unseen))))
    size = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("path", "line")))
    cosines = (weighted.withColumn("size", size).join(vectors, "term")
               .groupBy("path", "line", "template", "licence")
               .agg(F.round(F.sum(F.col("value") * F.col("weight") / F.col("size")), 9).alias("cosine"))
               .where(F.col("cosine") >= least))
    best = F.min_by(F.struct("licence", "cosine"), F.struct(-F.col("cosine"), "licence")).alias("best")
    return cosines.groupBy("path").agg(best).select("path", "best.licence", "best.cosine")


def scan(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """Each file's ``licence``, its ``cosine`` and the ``licence_path`` it was found in.

    A file's own notice counts before an inherited one. ``licence`` is null for
    files without either, and for null paths. Other columns of ``files`` stay,
    except for those three. Of several licence files in a directory the closest
    match counts, then the first name.
    """
    results = ("licence", "cosine", "licence_path")
    files = files.drop(*results)
    own = detect(files, templates, least)
    directory = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    stated = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
              .groupBy(directory("path").alias("above"))
              .agg(F.min_by(F.struct("licence", "cosine", F.col("path").alias("licence_path")),
                            F.struct(-F.col("cosine"), "path")).alias("stated")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Ancestors are looked up once per directory, not per file.
    nearest = (files.where("path is not null").select(directory("path").alias("directory")).distinct()
               .withColumn("above", F.explode(F.array_distinct(above))).join(stated, "above")
               .groupBy("directory").agg(F.max_by("stated", F.length("above")).alias("inherited")))
    mine = own.select(F.col("path").alias("_path"), F.struct("licence", "cosine", F.col("path").alias("licence_path")).alias("_own"))
    found = (files.join(mine, F.col("path") == F.col("_path"), "left")
             .withColumn("_directory", directory("path"))
             .join(nearest.withColumnRenamed("directory", "_in").withColumnRenamed("inherited", "_inherited"),
                   F.col("_directory") == F.col("_in"), "left"))
    chosen = F.coalesce("_own", "_inherited")
    return found.select(*(F.col(f"`{n}`") for n in files.columns), *(chosen[n].alias(n) for n in results))
