"""Find license notices in texts with MinHash over overlapping windows.

Texts are cut into windows of eight words, every four words, and each window into shingles of three.  License templates are cut into
windows of eight words at every word, so that a window inside a copied notice equals one of
them, and one across its edge still shares half of its shingles.  Windows whose MinHash
agrees in any band retrieve the template, and the share of the template's shingles that
really stand around that place decides.

Each band is one MinHash value, so windows of similarity s meet with probability
1 - (1 - s) ** BANDS or more: 0.99998 at one half.
"""

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STEP, SHINGLE = 8, 4, 3
PER_WINDOW = WINDOW - SHINGLE + 1
BANDS = 16
#: Each band orders shingles anew by a multiplication modulo this prime.
PRIME = (1 << 31) - 1
LEAST_CONTAINED = 0.8

#: Words that come before "under the ... License".
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "covered"]
#: Names of licenses as such notices write them.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
}
#: Other notices by which a text states its license.
TEMPLATES: dict[str, str | list[str]] = {name: [f"{verb} under the {own}" for own in names for verb in VERBS] for name, names in NAMES.items()} | {
    "MIT (permission notice)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                               "and associated documentation files, to deal in the Software without restriction",
    "GPL (any later version)": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                               "published by the Free Software Foundation",
    "BSD (redistribution notice)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                                   "following conditions are met",
    "MPL-2.0 (source notice)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "LGPL": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "ISC (permission notice)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _code, _words in _CREATIVE_COMMONS.items():
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES[f"CC-{_code}-{_version}"] = [f"Licensed under CC {_code} {_version}",
                                               f"Creative Commons {_words} {_version} {_kind} License"]
#: Identifiers that source files name in an SPDX line.
_SPDX = ["Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-2.0", "Unlicense", "CC0-1.0",
         *[f"{_name}-{_which}" for _name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for _which in ("only", "or-later")],
         *[f"CC-{_code}-{_version}" for _code in _CREATIVE_COMMONS for _version in ("4.0", "3.0")]]
for _name in _SPDX:
    _known = TEMPLATES.get(_name, [])
    TEMPLATES[_name] = [*([_known] if isinstance(_known, str) else _known), f"SPDX-License-Identifier: {_name}"]


def _word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0)), lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hashes of every three words in a row; none for fewer words."""
    count = F.size(words) - (SHINGLE - 1)
    at = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _orders(shingles: Column) -> Column:
    """The shingles as numbers in another random order for every band."""
    numbers = F.transform(shingles, lambda s: F.pmod(s, F.lit(PRIME)))
    random = Random(5)
    factors = F.array(*[F.lit(random.randrange(1, PRIME)).cast("long") for _ in range(BANDS)])
    return _bound(numbers, lambda own: F.transform(factors, lambda f: F.transform(own, lambda s: s * f % PRIME)))


def _windows(orders: Column, count: Column, step: int) -> Column:
    """Windows as struct<at, bands>, each over the shingles of up to eight words from word ``at`` on: a MinHash value per band."""
    last = F.greatest(count - (1 if step > 1 else PER_WINDOW), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda i: F.struct(
        i.alias("at"), F.transform(orders, lambda own: F.array_min(F.slice(own, i + 1, PER_WINDOW))).alias("bands")))


def _shingled(text: Column) -> Column:
    """One row per text: its number of words and its shingles."""
    return F.inline(F.array(_bound(_word_hashes(text), lambda words: F.struct(F.size(words).alias("n"), _shingles(words).alias("shingles")))))


def _scanned(rows: DataFrame, step: int) -> DataFrame:
    """Add the windows of each row's shingles."""
    windows = _bound(_orders(F.col("shingles")), lambda orders: _windows(orders, F.size("shingles"), step))
    return rows.where(F.size("shingles") > 0).withColumn("windows", windows)


def find_licenses(docs: DataFrame, id_col: str, text_col: str, templates: dict[str, str | list[str]] | None = None,
                  contained: float = LEAST_CONTAINED) -> DataFrame:
    """Licenses stated in each text: doc_id, license, contained (share of the template), at (first word).

    Texts without a notice, null and empty texts give no row.  Templates of fewer than three
    words match nothing.  A license whose matching words are all part of a fuller match is left out,
    so a notice with a further restriction isn't taken for the one without.  ``templates`` maps names to one or more texts; all of them go to every executor,
    so it should hold notices rather than a corpus.
    """
    spark = docs.sparkSession
    notices = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in ([texts] if isinstance(texts, str) else texts)]
    given = spark.createDataFrame(notices, "license string, text string")
    index = (_scanned(given.select("license", _shingled(F.col("text"))), 1)
             .select("license", "n", "shingles", F.explode("windows").alias("window"))
             .select("license", "n", "shingles", F.posexplode("window.bands").alias("band", "key")).distinct())
    keys: list[set[int]] = [set() for _ in range(BANDS)]
    for row in index.select("band", "key").distinct().collect():  # as large as the templates
        keys[row["band"]].add(row["key"])

    # Equal MinHash values come from a shingle in common, so texts without any of the templates' shingles need no windows.
    known = [r[0] for r in index.select(F.explode("shingles")).distinct().collect()]
    texts = docs.select(docs[id_col].alias("doc_id"), _shingled(docs[text_col])).where(F.arrays_overlap("shingles", F.lit(known).cast("array<long>")))
    windows = _scanned(texts, STEP).select("doc_id", F.col("shingles").alias("text"), F.inline("windows"))
    meets = F.lit(False)
    for band in range(BANDS):
        meets = meets | F.get("bands", F.lit(band)).isin(keys[band])
    retrieved = (windows.where(meets).select("doc_id", "text", "at", F.posexplode("bands").alias("band", "key"))
                 .join(F.broadcast(index), ["band", "key"]).drop("band", "key"))
    start = F.greatest(F.col("at") - F.col("n"), F.lit(0))
    around = F.slice("text", start + 1, 2 * F.col("n") + WINDOW)
    hits = F.array_intersect("shingles", around)
    share = F.size("hits") / F.size(F.array_distinct("shingles"))
    found = (retrieved.withColumn("hits", hits).withColumn("contained", share).where(F.col("contained") >= contained)
             .groupBy("doc_id", "license").agg(F.max(F.struct("contained", "hits")).alias("best"), F.min("at").alias("at"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("license", "best.contained", "at", "best.hits")).alias("all")))
    part_of = lambda a, b: (F.size(a["hits"]) < F.size(b["hits"])) & (F.size(F.array_except(a["hits"], b["hits"])) == 0)
    whole = F.filter("all", lambda a: ~F.exists("all", lambda b: part_of(a, b)))
    return found.select("doc_id", F.inline(whole)).drop("hits")
