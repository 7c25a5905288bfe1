"""Finds license notices in texts, with built-in Spark functions only.

Each template is looked for in overlapping windows of twice its length. A window retrieves a template if
one of ``BANDS`` MinHash values of its five-word shingles equals the template's; then the share of the
template's shingles that the window holds decides. A window with four fifths of a template has a Jaccard
similarity of at least 0.36 to it, so 24 bands of one value miss it once in 50,000 times.

A window can share a MinHash value only if it holds the very shingle that has this value in the template.
So signatures are computed for windows around those shingles, and all others cost one set lookup.

SPDX tags are shorter than a shingle. They have a fixed form and are read as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 24
SEGMENT = 512

# Notices, headers, short forms and sections that only one license has, by SPDX identifier.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
     "version 2 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("MIT", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"),
    ("BSD", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"),
    ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either "
     "version 2 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
     "version 2.1 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
     "version 3 of the License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
     "version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software"),
    ("Apache-2.0", "Licensed under Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache 2.0 License"),
    ("Apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
     "copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work"),
    ("Apache-2.0", "You must cause any modified files to carry prominent notices stating that You changed the files"),
    ("Apache-2.0", "This License does not grant permission to use the trade names, trademarks, service marks, or product names of the Licensor"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("BSD", "Licensed under the BSD License"),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
     "disclaimer in the documentation and/or other materials provided with the distribution"),
    ("GPL-2.0", "Each time you redistribute the Program (or any work based on the Program), the recipient automatically receives a "
     "license from the original licensor to copy, distribute or modify the Program subject to these terms and conditions"),
    ("GPL-3.0", "licensed under the GNU General Public License v3.0"),
    ("GPL-3.0", "a work licensed under version 3 of the GNU Affero General Public License into a single combined work"),
    ("AGPL-3.0", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("LGPL-2.1", "We call this license the \"Lesser\" General Public License because it does Less to protect the user's freedom"),
    ("LGPL-3.0", "The object code form of an Application may incorporate material from a header file that is part of the Library"),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0"),
    ("MPL-2.0", "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You "
     "contribute, must be under the terms of this License"),
    ("EPL-2.0", "may also be made available under the following Secondary Licenses when the conditions for such availability set forth "
     "in the Eclipse Public License, v. 2.0 are satisfied"),
    ("CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
     "Affirmer's Copyright and Related Rights"),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
     "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    ("BSL-1.0", "unless such copies or derivative works are solely in the form of machine-executable object code generated by a source "
     "language processor"),
    ("Zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"),
]
TAG = "SPDX-License-Identifier:"


def _word_hashes(text: str) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _shingles(words: str) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    return F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))),
    ).otherwise(F.array().cast("array<bigint>"))


def _segments(shingles: str, margin: int) -> Column:
    """Stretches of a text's shingles, each with ``margin`` more on both sides: a window around a place in a
    stretch lies in it whole, so that no later row carries a whole text."""

    def stretch(i: Column) -> Column:
        own = i * SEGMENT
        first = F.greatest(own - margin, F.lit(0))
        near = F.slice(shingles, first + 1, own + SEGMENT + margin - first)
        return F.struct(own.alias("own"), first.alias("first"), near.alias("near"))

    return F.when(
        F.size(shingles) > 0, F.transform(F.sequence(F.lit(0), F.expr(f"int((size({shingles}) - 1) div {SEGMENT})")), stretch)
    )


def _min_hash(shingles: Column, band: Column) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))


def _templates(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """A row per template and band, with the shingle that has the least hash there."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(n).alias("license"), F.lit(t).alias("text")) for i, (n, t) in enumerate(licenses)]
    texts = spark.range(1).select(F.inline(F.array(*rows)))
    return (
        texts.withColumn("words", _word_hashes("text"))
        .withColumn("parts", F.array_distinct(_shingles("words")))
        .where(F.size("parts") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
        .withColumn("least", _min_hash(F.col("parts"), F.col("band")))
        .withColumn("anchor", F.expr("filter(parts, s -> xxhash64(s, band) = least)[0]"))
        .select("template", "license", "parts", F.size("parts").alias("n"), "band", "least", "anchor")
    )


def _tagged(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``license`` of SPDX tags: the identifiers that AND and OR join, versions with "only" or "or later" as one."""
    found = F.regexp_extract_all("text", F.lit(TAG + r"[ \t]*([\w.+() \t-]+)"), F.lit(1))
    terms = F.filter(F.split("tag", r"[ \t()]+"), lambda t: t != "")
    named = F.filter("terms", lambda t, i: (i == 0) | ((i % 2 == 0) & F.get("terms", i - 1).isin("AND", "OR")))
    return (
        documents.where(F.contains("text", F.lit(TAG)))
        .select("doc_id", F.explode(found).alias("tag"))
        .select("doc_id", terms.alias("terms"))
        .select("doc_id", F.explode(named).alias("name"))
        .select("doc_id", F.regexp_replace("name", r"(-only|-or-later|\+)?\.?$", "").alias("license"))
        .where("license <> ''")
    )


def find_licenses(
    documents: DataFrame, licenses: list[tuple[str, str]] = LICENSES, containment: float = CONTAINMENT
) -> DataFrame:
    """Licenses that a document names in a notice or an SPDX tag: ``doc_id``, ``license``, ``containment`` and ``word``.

    ``licenses`` lists names and notices of five words or more; a name may have several. ``containment``
    is the largest share of a notice's shingles found in one window, and ``word`` where that window starts.
    A tag counts as 1 and has no ``word``.
    Case and punctuation do not matter. A document has a row per license found and none otherwise; null
    and empty texts have none. Rows that repeat a doc_id are taken together.
    """
    templates = _templates(documents.sparkSession, licenses).select("anchor", "n").toPandas()
    anchors = [int(a) for a in templates["anchor"].unique()]
    known = F.broadcast(_templates(documents.sparkSession, licenses))
    margin = 2 * int(templates["n"].max()) if len(templates) else 0
    hits = (
        documents.select("doc_id", _word_hashes("text").alias("words"))
        .select("doc_id", _shingles("words").alias("shingles"))
        .select("doc_id", F.explode(_segments("shingles", margin)).alias("segment"))
        .select("doc_id", "segment.*")
        .select(
            "doc_id", "first", "near",
            F.filter(
                F.sequence(F.lit(0), F.size("near") - 1),
                lambda i: F.get("near", i).isin(anchors) & (i + F.col("first")).between(F.col("own"), F.col("own") + SEGMENT - 1),
            ).alias("places"),
        )
        .select("doc_id", "first", "near", F.explode("places").alias("place"))
        .withColumn("anchor", F.get("near", F.col("place")))
        .withColumn("place", (F.col("place") + F.col("first")).cast("long"))
    )
    windows = (
        hits.join(known, "anchor")
        .withColumn("word", F.explode(F.expr("array((place div n) * n, greatest((place div n) - 1, 0L) * n)")))
        .withColumn("window", F.slice("near", (F.col("word") - F.col("first")).cast("int") + 1, F.col("n") * 2))
        .where(_min_hash(F.col("window"), F.col("band")) == F.col("least"))
        .withColumn("containment", F.size(F.array_intersect("window", "parts")) / F.col("n"))
        .where(F.col("containment") >= containment)
    )
    tagged = _tagged(documents).select("doc_id", "license", F.lit(1.0).alias("containment"), F.lit(None).cast("long").alias("word"))
    every = windows.select("doc_id", "license", "containment", "word").unionByName(tagged)
    best = every.groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("back"))).alias("best"))
    return best.select("doc_id", "license", F.col("best.containment").alias("containment"), (-F.col("best.back")).alias("word"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
