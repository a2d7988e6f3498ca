"""Licence notices in texts, found by MinHash over overlapping windows.

Licence templates and texts are cut into short overlapping windows of word shingles.
Each of BANDS hash orders names the first shingle of a window; a text window and a
template window that agree in any order are a candidate. Then the template's shingles
are counted exactly in the passage around it: a notice is reported where at least
LEAST_CONTAINED of them stand.

Windows hold whole shingles only. So a notice of a single shingle is a window of its own,
and makes up a third of the text window that it stands in; every order, being a hash of
its own, finds it with that chance: at most (2/3)**BANDS, or 1 in 17,000, are missed.
Longer notices have several windows that match nearly whole.

SPDX-License-Identifier tags are read as they are written, since most are shorter than a
shingle. They name any licence, with versions "only" and "or later" as one.

Everything runs as DataFrame expressions. Letters and digits form words, case is
ignored. Texts with fewer words than a shingle are one shortened shingle; null and empty
texts hold no notice. Repeated rows with one id are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW_SHINGLES = 3
STRIDE = 2
BANDS = 24
LEAST_CONTAINED = 0.8

# Public licence notices and the opening grants of licence texts.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.0": [
        "under the terms of the GNU Library General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Licensed under the ISC License.",
        "distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# A tag, and the licences after it: ids with or without an exception, joined by AND or OR.
TAG = r"(?i)\bSPDX-License-Identifier:"
_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_EXCEPTION = rf"[ \t]+WITH[ \t]+{_ID}"
_TERM = rf"[ \t(]*{_ID}(?:{_EXCEPTION})?[ \t)]*"
TAGGED = rf"^{_TERM}(?:(?:AND|OR)\b{_TERM})*"


def template_table(spark: SparkSession, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(license, notice) rows from a dict of notices by licence."""
    rows = [(name, notice) for name, notices in (templates or TEMPLATES).items() for notice in notices]
    return spark.createDataFrame(rows, "license string, notice string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _last(words: Column) -> Column:
    """Where the last shingle starts."""
    return F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))


def _shingle(words: Column, at: Column) -> Column:
    """The hash of the words from ``at``; a passage shorter than a shingle has only fewer."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)])


def _shingles(words: Column) -> Column:
    """All distinct shingle hashes of a short passage."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), _last(words)), lambda at: _shingle(words, at)))


def _bands(df: DataFrame, stride: int) -> DataFrame:
    """Replace ``words`` by the windows: where each starts (``at``), and its first shingle in every order.

    Words are hashed in the step that lists the windows, and no row carries them further.
    """
    keys = [c for c in df.columns if c != "words"]
    starts = df.withColumn("at", F.explode(F.sequence(F.lit(0), _last(F.col("words")), F.lit(stride))))
    places = [F.col("at") + i for i in range(WINDOW_SHINGLES)]
    shingles = [
        F.when(at <= _last(F.col("words")), _shingle(F.col("words"), at)).alias(f"h{i}") for i, at in enumerate(places)
    ]
    windows = starts.select(*keys, "at", *shingles).withColumn("order", F.explode(F.array(*map(F.lit, range(BANDS)))))
    # A missing shingle must not come first: hashing skips nulls and would leave the order's own hash.
    hashes = [F.when(F.col(f"h{i}").isNotNull(), F.xxhash64(f"h{i}", "order")) for i in range(WINDOW_SHINGLES)]
    first = F.least(*hashes)
    return windows.select(*keys, "at", first.alias("band"))


def _tag_name(spdx_id: Column) -> Column:
    """The licence that an SPDX id names, as in TEMPLATES where it is there."""
    name = F.regexp_replace(spdx_id, r"(?i)(-only|-or-later|\+)$", "")
    name = F.regexp_replace(name, r"(?i)^BSD-\d-Clause.*", "BSD")
    known = F.create_map(*[F.lit(x) for license in TEMPLATES for x in (license.lower(), license)])
    return F.coalesce(F.try_element_at(known, F.lower(name)), name)


def tagged_licenses(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(_id, license, at) of every licence in an SPDX tag; at: the tag's first word."""
    parts = df.where(F.col(id_col).isNotNull() & F.col(text).rlike(TAG)).select(
        F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, TAG)).alias("part", "after")
    )
    parts = parts.select(
        "_id", "_text", "part", F.size(_words(F.col("after"))).alias("n"), F.regexp_extract("after", TAGGED, 0).alias("ids")
    ).distinct()
    # The words of the parts before, and the three of every tag between them.
    earlier = Window.partitionBy("_id", "_text").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ids = F.regexp_extract_all(F.regexp_replace("ids", _EXCEPTION, " "), F.lit(_ID), F.lit(0))
    return (
        parts.withColumn("at", F.sum(F.col("n") + 3).over(earlier) - 3)
        .where("part > 0")
        .select("_id", F.explode(F.array_except(ids, F.array(F.lit("AND"), F.lit("OR")))).alias("id"), "at")
        .select("_id", _tag_name(F.col("id")).alias("license"), "at")
    )


def find_licenses(df: DataFrame, templates: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, license, contained, word_position) of every licence with a notice or tag in a text.

    contained: the share of the notice's shingles found; word_position: the first word of
    the window that led to it. Where notices of several licences fit one window, as two
    versions of a licence do, those that fit best count.
    """
    notices = templates.select("license", _words(F.col("notice")).alias("words")).where(F.size("words") > 0)
    notices = notices.withColumns({"notice": _shingles(F.col("words")), "length": F.size("words")})
    # A window of one notice also leads to those that share a shingle with it, so that they are always compared.
    alike = notices.select("words", F.col("notice").alias("like"))
    rivals = notices.drop("words").join(F.broadcast(alike), F.arrays_overlap("notice", "like")).drop("like")
    known = _bands(rivals, 1).select("license", "notice", "length", "band").distinct()
    texts = df.select(F.col(id_col).alias("_id"), _words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    # The templates are a fixed list of short notices, so they are safe to broadcast.
    met = _bands(texts, STRIDE).join(F.broadcast(known), "band").drop("band").distinct()
    # All candidates of a text in one row, so that its words are found once.
    met = met.groupBy("_id").agg(F.collect_list(F.struct("license", "notice", "length", "at")).alias("met"))
    near = met.join(df.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_id")
    near = near.select("_id", "met", _words(F.col("_text")).alias("words"))

    def judged(c: Column) -> Column:
        start = F.greatest(c["at"] - c["length"], F.lit(0))
        passage = F.slice("words", start + 1, 2 * c["length"] + SHINGLE_WORDS + WINDOW_SHINGLES)
        shared = F.size(F.array_intersect(c["notice"], _shingles(passage)))
        return F.struct(c["license"].alias("license"), c["at"].alias("at"), (shared / F.size(c["notice"])).alias("contained"))

    return (
        near.select("_id", F.inline(F.transform("met", judged)))
        .where(F.col("contained") >= LEAST_CONTAINED)
        .withColumn("_place", F.rank().over(Window.partitionBy("_id", "at").orderBy(F.desc("contained"))))
        .where("_place = 1")
        .select("_id", "license", "at", "contained")
        .union(tagged_licenses(df, id_col, text).withColumn("contained", F.lit(1.0)))
        .groupBy("_id", "license")
        .agg(F.max("contained").alias("contained"), F.min("at").cast("long").alias("word_position"))
        .withColumnRenamed("_id", id_col)
    )
