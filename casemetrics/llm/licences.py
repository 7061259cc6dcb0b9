"""Licence notices in documents.

Texts and notices are cut into overlapping windows of a few word shingles.  A
window's MinHash bands (one row each) retrieve the notices that share a band, and a
notice of a single shingle is looked up by the shingle itself; a notice is reported where the document holds at least ``CONTAINED`` of its shingles
close together.  Notices that share a shingle, such as those of two versions of a
licence, compete for its place: the one that is contained best is meant.  Texts are
searched by one column expression and are not shuffled.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casemetrics.llm.common import WORD, read
from casemetrics.llm.pii import let

SHINGLE_WORDS = 5
CONTAINED = 0.8
# Two shingles a window and ten bands: a window that shares one of three different
# shingles with a notice's window meets it in some band with probability 0.98, an equal one always.
WINDOW = 2
BANDS = 10


def gnu_notices(name: str, version: str) -> list[str]:
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"{free} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"{free}, version {version}, as published by the Free Software Foundation.",
    ]


# Notices by licence, as projects commonly write them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "GPL-1.0": gnu_notices("General Public License", "1"),
    "GPL-2.0": gnu_notices("General Public License", "2"),
    "GPL-3.0": gnu_notices("General Public License", "3"),
    "LGPL-2.0": gnu_notices("Library General Public License", "2") + gnu_notices("Lesser General Public License", "2"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}


def shingles(text: Column) -> Column:
    """Hashes of every ``SHINGLE_WORDS`` words; letter case and punctuation at word ends do not count."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    words = F.transform(words, lambda w: F.xxhash64(F.btrim(w, F.lit(".,;:!?()\"'"))))
    return let(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1),
        lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(SHINGLE_WORDS))))).otherwise(F.array().cast("array<bigint>")))


def bands(window: list[Column]) -> list[Column]:
    """One MinHash per band, the least of the window's shingles hashed anew for the band; last, the first shingle itself."""
    return [F.least(*(F.xxhash64(h, F.lit(b)) for h in window)) for b in range(BANDS)] + [window[0]]


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``licence, notice, wanted``: each notice with its distinct shingles; notices below five words are left out."""
    rows = [(licence, text) for licence, texts in notices.items() for text in texts]
    table = spark.createDataFrame(rows, "licence string, notice string")
    return table.select("licence", "notice", F.array_distinct(shingles(F.col("notice"))).alias("wanted")).where(F.size("wanted") > 0)


def windows(items: Column) -> Column:
    """Start positions (from 1) of all windows: one for each shingle, the last ones shorter."""
    return F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items))).otherwise(F.array().cast("array<int>"))


def window_at(items: Column, start: Column) -> list[Column]:
    return [F.element_at(items, F.least(start + k, F.size(items))) for k in range(WINDOW)]


def scan_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Licences that documents (``doc_id, text``) state: ``doc_id, licence, first_word, containment``.

    One row per document and licence: the place of its earliest notice (in words from
    0, up to a notice's length early) and the largest share of a notice's shingles found.
    Null and empty texts, and texts below five words, have none.
    """
    table = notice_table(docs.sparkSession, notices)
    cut = table.select("*", F.explode(windows(F.col("wanted"))).alias("at"))
    named = F.array(*(F.struct(F.lit(b).alias("band"), key.alias("key")) for b, key in enumerate(bands(window_at(F.col("wanted"), F.col("at"))))))
    keys = cut.select("wanted", F.inline(named)).where((F.col("band") < BANDS) | (F.size("wanted") == 1))
    known: dict[int, list[int]] = {b: [] for b in range(BANDS + 1)}
    for band, key in keys.select("band", "key").distinct().collect():  # a few for each word of the notices
        known[band].append(key)
    longest = max(len(text.split()) for texts in notices.values() for text in texts)

    def hits(items: Column) -> Column:
        """For each window, whether a band of it is known."""
        following = [F.slice(items, F.lit(k + 1), F.size(items)) for k in range(1, WINDOW)]
        return F.zip_with(items, *following, lambda first, second: functools.reduce(operator.or_, (
            key.isin(known[band]) for band, key in enumerate(bands([first, F.coalesce(second, first)])))))

    def near(items: Column, start: Column) -> Column:
        first = F.greatest(start - longest, F.lit(1))
        return F.struct(start.alias("at"), first.alias("first"), F.element_at(items, start).alias("shingle"),
                        F.slice(items, first, 2 * longest + WINDOW).alias("near"))

    places = let(shingles(F.coalesce("text", F.lit(""))), lambda items: let(hits(items), lambda hit: F.transform(
        F.filter(windows(items), lambda s: F.element_at(hit, s)), lambda s: near(items, s))))
    by_shingle = table.select("licence", "wanted", F.posexplode("wanted").alias("index", "shingle"))
    retrieved = docs.select("doc_id", F.inline(places)).join(F.broadcast(by_shingle), "shingle")  # as many rows as the notices have shingles
    size = F.size("wanted")

    def share(start: Column, end: Column) -> Column:
        return F.size(F.array_intersect("wanted", F.slice("near", start - F.col("first") + 1, end - start))) / size

    # A notice that holds the shingle lies within its own length of it, also with words put in.
    # Parts of two neighbours can add up to a third notice, so shingles in their exact places count first.
    start = F.greatest(F.col("at") - size + 1, F.col("first"))
    exact = F.col("at") - F.col("index")
    fit = F.struct(share(F.greatest(exact, F.col("first")), exact + size).alias("in_place"), "containment")
    place = Window.partitionBy("doc_id", "at", "text_id")  # ids may repeat
    return (
        retrieved.withColumn("containment", share(start, F.col("at") + size + WINDOW - 1)).where(F.col("containment") >= CONTAINED)
        .select("doc_id", "at", F.xxhash64("near").alias("text_id"), "licence", (start - 1).alias("first_word"), "containment", fit.alias("fit"))
        .withColumn("best", F.max("fit").over(place)).where("fit = best")
        .groupBy("doc_id", "licence").agg(F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licences(read(spark, data_dir, "documents"))
