"""Licence notices in documents, by similarity to known wordings.

Passages are the lines, sentences and paragraphs of a text, without case and punctuation.
Their similarity to a template is the Dice coefficient of their distinct word bigrams. A passage that is much
shorter or longer than a template can't reach the threshold and is never compared, and
neither is a text without any of the words that every passage at the threshold needs.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)

# Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    *(
        (f"CC-{code}-4.0", wording)
        for code, name in CREATIVE_COMMONS
        for wording in (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under CC {code} 4.0.",
            f"Licensed under the Creative Commons {name} 4.0 International License.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_START),
    ("BSD-2-Clause", f"{BSD_START} {BSD_CLAUSES}"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{BSD_START} {BSD_CLAUSES} 3. {BSD_NAMES}"),
    ("BSD-3-Clause", BSD_NAMES),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-3.0", "Licensed under the GPL v3."),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0."),
    ("GPL-2.0", "Licensed under the GPL v2."),
    ("GPL-2.0", GNU_NOTICE.format(name="General", version="2")),
    ("LGPL-3.0", GNU_NOTICE.format(name="Lesser General", version="3")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", GNU_NOTICE.format(name="Lesser General", version="2.1")),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", GNU_NOTICE.format(name="Affero General", version="3")),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


SENTENCE_END = "\x01"
# Words too frequent in any English text to tell a notice by.
FREQUENT = set(
    "0 1 2 3 4 a all an and any are as at be by for free from in is it may not of on or provided related that the this to "
    "under use used whom with without work you".split()
)


def _plain(text):
    """Lower-cased words with one space between them; line breaks and sentence ends stay."""
    marked = F.regexp_replace(F.lower(text), r"[.!?;:](?=\s)", SENTENCE_END)
    return F.regexp_replace(marked, r"[^\p{L}\p{N}\n\x01]+", " ")


def _bigrams(words):
    """The distinct pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _words(passage):
    return F.split(F.trim(F.regexp_replace(passage, r"[\s\x01]+", " ")), " ")


def _marks(templates: list[list[str]], threshold: float) -> list[str]:
    """Words of which every passage that reaches ``threshold`` for a template (its distinct
    bigrams) holds one. Such a passage lacks a bounded share of the bigrams, so words that
    occur in more of them than that can't all be missing. Frequent words come last."""
    lacking = (2 - 2 * threshold) / (2 - threshold)
    pairs = [[set(bigram.split(" ")) for bigram in bigrams] for bigrams in templates]
    needs = [min(len(bigrams), int(len(bigrams) * lacking + 1e-9) + 1) for bigrams in pairs]
    marks: set[str] = set()
    for avoided in (FREQUENT, set()):
        while True:
            gains: Counter[str] = Counter()
            for bigrams, need in zip(pairs, needs):
                left = [words for words in bigrams if not words & marks]
                still = need - (len(bigrams) - len(left))
                if still > 0:
                    found = Counter(word for words in left for word in words - avoided)
                    gains.update({word: min(n, still) for word, n in found.items()})
            if not gains:
                break
            marks.add(max(gains, key=lambda word: (gains[word], word)))
    return sorted(marks)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, license, similarity, passage)``: for each doc_id of ``docs`` (doc_id,
    text; other columns are ignored) and licence with a passage at ``threshold`` or more,
    the most similar one. NULL and empty texts have none; rows that repeat a doc_id are
    one document. A template of fewer than two words has no bigrams and finds nothing."""
    spark = docs.sparkSession
    rows = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(k).alias("license"), F.lit(t).alias("text")) for i, (k, t) in enumerate(templates)))
    known = spark.range(1).select(F.explode(rows).alias("t")).select("t.*")
    known = known.withColumn("bigrams", _bigrams(_words(_plain(F.col("text"))))).withColumn("wanted", F.size("bigrams"))
    known = known.where("wanted > 0")
    sets = [row.bigrams for row in known.select("bigrams").collect()]
    low, high = min(map(len, sets), default=1), max(map(len, sets), default=0)
    marked = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_marks(sets, threshold))})(?![\p{{L}}\p{{N}}])"
    known = known.select("template", "license", "wanted", F.explode("bigrams").alias("bigram"))

    # 2 * common / (a + b) >= threshold bounds the ratio of a and b on both sides
    ratio = (2 - threshold) / threshold + 1e-9
    plain = _plain(F.col("text").cast("string"))
    blank_line = r"\n *\n"
    passages = F.array_union(F.array_union(F.split(plain, "\n"), F.split(plain, blank_line)), F.split(plain, f"\x01|{blank_line}"))
    # rows that repeat a doc_id are compared each
    found = docs.where(F.lower(F.col("text").cast("string")).rlike(marked)).select("doc_id", F.monotonically_increasing_id().alias("row"), passages.alias("passages"))
    found = found.select("doc_id", "row", F.posexplode("passages").alias("place", "passage"))
    # inline() keeps its results, which Spark would otherwise compute anew for each use
    found = found.select("doc_id", "row", "place", F.inline(F.array(F.struct(_words(F.col("passage")).alias("words")))))
    found = found.withColumn("length", F.size("words") - 1)
    found = found.where((F.col("length") >= low / ratio) & (F.col("length") <= high * ratio))
    kept = F.struct(F.array_join("words", " ").alias("passage"), _bigrams(F.col("words")).alias("bigrams"))
    found = found.select("doc_id", "row", "place", F.inline(F.array(kept)))
    found = found.select("doc_id", "row", "place", "passage", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram"))
    near = (F.col("size") >= F.col("wanted") / ratio) & (F.col("size") <= F.col("wanted") * ratio)
    common = found.join(F.broadcast(known), "bigram").where(near)
    common = common.groupBy("doc_id", "row", "place", "template", "license", "size", "wanted", "passage").agg(F.count("*").alias("n"))
    similarity = 2 * F.col("n") / (F.col("size") + F.col("wanted"))
    alike = common.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)
    # wordings of several licences are alike: a passage counts for the nearest one only
    nearest = alike.groupBy("doc_id", "row", "place").agg(F.max(F.struct("similarity", "license", "passage")).alias("near"))
    # a sentence of a longer notice is no notice of its own
    padded = lambda passage: F.concat(F.lit(" "), passage, F.lit(" "))
    inside = lambda a, b: (a["passage"] != b["passage"]) & F.contains(padded(b["passage"]), padded(a["passage"]))
    notices = nearest.groupBy("doc_id").agg(F.collect_set("near").alias("all"))
    notices = notices.select("doc_id", F.inline(F.filter("all", lambda a: ~F.exists("all", lambda b: inside(a, b)))))
    best = notices.groupBy("doc_id", "license").agg(F.max(F.struct("similarity", "passage")).alias("best"))
    return best.select("doc_id", "license", "best.similarity", "best.passage")
