"""Find licence notices in texts by the word shingles they share with known notices.

Every notice has a template. Its shingles (runs of five words, or all of a shorter notice)
are looked up in the texts, and a stretch half as long again as the template that holds
enough of them is a match. Case, punctuation, line breaks and comment marks don't count.

Texts without any of a few words are skipped first. These anchors are derived from the
templates so that no text without them can hold enough shingles.

All work is done by DataFrame functions. Null and blank texts match nothing. A repeated
document counts once; a notice that repeats in a document is reported at its first place.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

WORDS = 5
# Shorter words are too common in texts to be anchors, unless a notice has no others.
ANCHOR_LENGTH = 6

Templates = dict[str, str | tuple[str, ...]]


def _gnu(name: str, version: str, short: str) -> tuple[str, ...]:
    """Notices of one version of a GNU licence."""
    terms = f"under the terms of the GNU {name} as published by the Free Software Foundation"
    major = version.removesuffix(".0")
    return (
        f"{terms}; either version {major} of the License",
        f"{terms}; version {major} of the License",
        f"GNU {name} version {major}",
        f"GNU {name} v{major}",
        f"GNU {name} (\"{short}\") version {major}",
        f"version {major} of the GNU {name}",
        f"SPDX-License-Identifier: {short}-{version}",
    )


def _creative_commons(name: str, code: str, version: str) -> tuple[str, ...]:
    """Notices of one version of a Creative Commons licence."""
    return (
        f"Creative Commons {name} {version}",
        f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} {version}",
        f"Creative Commons {name} License {version}",
        f"CC {code} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    )


# Notices as their licences or common practice word them.
TEMPLATES: Templates = {
    "Apache-1.1": "The Apache Software License, Version 1.1",
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "Apache-2.0 file header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "Artistic-2.0": ("The Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "governed by a BSD-style license",
        "under the BSD License",
    ),
    "BSD-2-Clause": ("SPDX-License-Identifier: BSD-2-Clause", "BSD 2-Clause License"),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "SPDX-License-Identifier: BSD-3-Clause",
        "BSD 3-Clause License",
    ),
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
        "has waived all copyright and related or neighboring rights",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "Common Development and Distribution License (CDDL) Version 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"),
    "GFDL": "under the terms of the GNU Free Documentation License",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "MIT": ("Released under the MIT License.", "under the MIT License", "The MIT License (MIT)", "MIT License Copyright (c)", "SPDX-License-Identifier: MIT"),
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "OFL-1.1": "SIL Open Font License, Version 1.1",
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"),
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "reserved": "All rights reserved.",
}
for _short, _name, _versions in (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
):
    TEMPLATES |= {f"{_short}-{v}": _gnu(_name, v, _short) for v in _versions}
for _code, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    TEMPLATES |= {f"CC-{_code}-{v}": _creative_commons(_name, _code, v) for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}


def notices(templates: Templates) -> list[tuple[str, str]]:
    """Licence and text of each notice; a licence may have one or several."""
    return [(name, text) for name, texts in sorted(templates.items()) for text in ([texts] if isinstance(texts, str) else texts)]


def _has(word: str, anchor: str) -> bool:
    """Long anchors may be part of a word, short ones are whole words."""
    return anchor in word if len(anchor) >= ANCHOR_LENGTH else anchor == word


def anchor_words(templates: Templates, least: float) -> list[str]:
    """Words of which every text that holds ``least`` of a notice's shingles has one."""
    anchors: list[str] = []
    still = []
    for _, text in notices(templates):
        words = re.findall("[a-z0-9]+", text.lower())
        runs = {tuple(words[i : i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))} if words else set()
        still.append((runs, len(runs)))
    while True:
        # Notices that could be found by shingles without an anchor.
        still = [({r for r in runs if not any(_has(w, a) for a in anchors[-1:] for w in r)}, size) for runs, size in still]
        still = [(runs, size) for runs, size in still if runs and len(runs) >= least * size - 1e-9]
        if not still:
            return anchors
        counts = Counter(word for runs, size in still for word in {w for r in runs for w in r})
        anchors.append(max(counts, key=lambda w: (len(w) >= ANCHOR_LENGTH, counts[w], len(w), w)))


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def shingle_list(words: Column, width: Column | int) -> Column:
    """Hash of each run of ``width`` words; fewer words make one shorter run."""
    last = F.greatest(F.size(words) - width + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, width)))


def template_table(docs: DataFrame, templates: Templates) -> DataFrame:
    """Return ``license, wanted, width, size``, one row per notice."""
    rows = docs.sparkSession.createDataFrame(notices(templates), "license string, text string")
    rows = rows.withColumn("words", word_list(F.col("text"))).where(F.size("words") > 0)
    rows = rows.withColumn("width", F.least(F.size("words"), F.lit(WORDS)))
    rows = rows.withColumn("wanted", F.array_distinct(shingle_list(F.col("words"), F.col("width"))))
    return rows.select("license", "wanted", "width", F.size("wanted").alias("size"))


def stretches(hits: Column, size: Column) -> Column:
    """For each of ``hits``, its place and the number of different shingles from there on."""
    span = (size + 2 * F.greatest(F.lit(1), F.floor(size / 4))).cast("int")

    def stretch(hit: Column, i: Column) -> Column:
        inside = F.filter(F.slice(hits, i + 1, span), lambda h: h["at"] < hit["at"] + span)
        return F.struct(hit["at"].alias("at"), F.size(F.array_distinct(inside["shingle"])).alias("n"))

    return F.transform(hits, stretch)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Templates = TEMPLATES,
    least: float = 0.8,
) -> DataFrame:
    """Return ``id, license, containment, first_word`` for each notice found in a document."""
    storage_root(docs.sparkSession)
    known = template_table(docs, templates).checkpoint()
    # The templates are the library's or the caller's own list, a few rows each.
    listed = known.groupBy("width").agg(F.flatten(F.collect_set("wanted")).alias("values")).collect()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # One search for all anchors, without a lower-case copy of every text.
    anchors = "|".join(a if len(a) >= ANCHOR_LENGTH else f"(?<![a-z0-9]){a}(?![a-z0-9])" for a in anchor_words(templates, least))
    texts = texts.where(F.col("text").rlike(f"(?i){anchors}")).select("id", word_list(F.col("text")).alias("words")).checkpoint()
    found = texts.select("id", F.lit(0).alias("width"), F.array().cast("array<struct<at:int,shingle:bigint>>").alias("hits")).limit(0)
    for row in listed:
        places = F.transform(shingle_list(F.col("words"), row["width"]), lambda s, i: F.struct((i + 1).alias("at"), s.alias("shingle")))
        hits = F.filter(places, lambda p: p["shingle"].isin(sorted(set(row["values"]))))
        found = found.union(texts.select("id", F.lit(row["width"]).alias("width"), hits.alias("hits")).where(F.size("hits") > 0))
    shared = F.size(F.array_intersect("hits.shingle", "wanted")) / F.col("size")
    own = F.filter("hits", lambda h: F.array_contains("wanted", h["shingle"]))
    full = F.filter("places", lambda p: p["n"] / F.col("size") >= least)
    return (
        found.join(F.broadcast(known), "width")
        .where(shared >= least)
        .select("id", "license", "size", own.alias("hits"))
        .select("id", "license", "size", stretches(F.col("hits"), F.col("size")).alias("places"))
        .select("id", "license", "size", full.alias("places"))
        .where(F.size("places") > 0)
        .groupBy("id", "license")
        .agg(F.max(F.array_max("places.n") / F.col("size")).alias("containment"), F.min(F.array_min("places.at")).alias("first_word"))
        .withColumnRenamed("id", id_col)
    )
