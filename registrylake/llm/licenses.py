"""Licence notices in whole texts, found with MinHash bands and checked exactly.

A text's normalised words are cut into overlapping windows of five-word shingles, sized by
template length so that any notice lies wholly inside one. MinHash signatures of a window and
a template, one value a band, retrieve the templates that a window may hold. The number of
bands follows from the smallest similarity that a window with a match can have, so that fewer
than one match in ``1 / MISS`` is not retrieved. A retrieved template matches when at least 80 %
of its shingles, compared as text, stand in the window. Licences share much of their wording, so a
match whose shingles all belong to a better match of the same document is dropped.

Only texts that can match are cut: without one of a template's anchor words, chosen so that
more than 20 % of its shingles hold one, too few of its shingles are left. All steps are
DataFrame expressions, and only the templates are sent to every task.

Odd input: a NULL or empty text has no notice and gives no row; repeated rows count as one
document; templates of fewer than five words are refused; an empty table gives no row.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Highest chance that no band of a matching window agrees with its template.
MISS = 1e-6

#: Names by which notices of one line refer to a licence.
NAMES = [
    ("mit", "the MIT License"),
    ("isc", "the ISC License"),
    ("bsd-2-clause", "the BSD 2-Clause License"),
    ("bsd-3-clause", "the BSD 3-Clause License"),
    ("apache-2.0", "the Apache License, Version 2.0"),
    ("apache-2.0", "the Apache License 2.0"),
    ("mpl-2.0", "the Mozilla Public License 2.0"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    *((f"cc-{kind.lower()}-{version}", f"CC {kind} {version}") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")),
    *(
        (f"{short}-{version}", f"the GNU {kind}General Public License{join}{version.removesuffix('.0')}")
        for short, kind, versions in (("gpl", "", "1.0 2.0 3.0"), ("lgpl", "Lesser ", "2.1 3.0"), ("agpl", "Affero ", "3.0"))
        for version in versions.split()
        for join in (", version ", " v")
    ),
]

#: Notices as they are printed in files: identifier, text. A licence may have several.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-sa-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("lgpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    *((license, f"{verb} under {name}") for license, name in NAMES for verb in ("Licensed", "Released", "Distributed")),
    ("apache-grant", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
]


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def anchor_words(words: list[str]) -> list[str]:
    """Longest words, as few as needed, of which every match must hold one: the shingles
    without any of them fall short of the containment."""
    shingles = [set(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
    cover = Counter(w for s in shingles for w in s)
    chosen: list[str] = []
    for word in sorted(cover, key=lambda w: (-len(w), w)):
        if sum(not s & set(chosen) for s in shingles) < CONTAINMENT * len(shingles):
            break
        chosen.append(word)
    return chosen


def _shingles(words: str) -> Column:
    """Shingles of an array of words as strings; none for fewer than five."""
    return F.expr(
        f"case when size({words}) >= {SHINGLE_WORDS} then transform(sequence(1, size({words}) - {SHINGLE_WORDS - 1}), "
        f"i -> array_join(slice({words}, i, {SHINGLE_WORDS}), ' ')) else array() end"
    )


def band_count(reach: int, shingles: list[int]) -> int:
    """Bands for windows of ``2 * reach - 1`` shingles and templates of so many shingles."""
    least = min((held := math.ceil(CONTAINMENT * n)) / (2 * reach - 1 + n - held) for n in shingles)
    return 1 if least >= 1 else math.ceil(math.log(MISS) / math.log(1 - least))


def _bands(shingles: str, count: str) -> Column:
    """MinHash value of each band: the smallest of the shingles' hashes under its seed."""
    return F.expr(f"transform(sequence(1, {count}), band -> array_min(transform({shingles}, h -> xxhash64(h, band))))")


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and licence: ``key, license, containment`` (best share of a
    notice's shingles) and ``word_position`` (first word of the window that holds it)."""
    templates = list(dict.fromkeys((name, tuple(template_words(notice))) for name, notice in (TEMPLATES if templates is None else templates)))
    words = {i: list(w) for i, (_, w) in enumerate(templates)}
    if short := [templates[i][0] for i, w in words.items() if len(w) < SHINGLE_WORDS]:
        raise ValueError(f"fewer than {SHINGLE_WORDS} words: {', '.join(short)}")
    # A template's reach is the power of two that holds its shingles.
    length = {i: len(w) - SHINGLE_WORDS + 1 for i, w in words.items()}
    reach_of = {i: 1 << (n - 1).bit_length() for i, n in length.items()}
    reaches = sorted(set(reach_of.values()))
    bands = {r: band_count(r, [n for i, n in length.items() if reach_of[i] == r]) for r in reaches}
    rows = [(i, templates[i][0], w, reach_of[i], bands[reach_of[i]]) for i, w in words.items()]
    known = (
        docs.sparkSession.createDataFrame(rows, "notice int, license string, words array<string>, reach int, bands int")
        .withColumn("own", F.array_distinct(_shingles("words")))
        .withColumn("hashes", F.expr("transform(own, s -> xxhash64(s))"))
        .select("notice", "license", "reach", "own", F.posexplode(_bands("hashes", "bands")).alias("band", "value"))
    )
    anchors = sorted({a for w in words.values() for a in anchor_words(w)})
    lowered = F.lower(F.col(text))
    # The text is normalised like the templates: letters and digits, lower case.
    may_match = docs.filter(lowered.rlike("|".join(anchors))).select(
        F.col(key), F.filter(F.split(lowered, r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("_words")
    )
    hashed = may_match.withColumn("_hashes", F.transform(_shingles("_words"), lambda s: F.xxhash64(s)))
    # Windows start a reach apart. They are cut in one array and then exploded, so no row carries
    # the whole text along.
    sizes = ", ".join(f"struct({r} as reach, {n} as bands)" for r, n in bands.items())
    cut = F.expr(f"""flatten(transform(array({sizes}), size ->
        transform(case when size(_hashes) > 0 then sequence(0, size(_hashes) - 1, size.reach) else array() end, at ->
            struct(size.reach, size.bands, at, slice(_words, at + 1, 2 * size.reach + {SHINGLE_WORDS - 2}) as words,
                   slice(_hashes, at + 1, 2 * size.reach - 1) as hashes))))""")
    windows = hashed.select(key, F.explode(cut).alias("w")).select(
        key, F.col("w.reach").alias("reach"), F.col("w.bands").alias("_bands"), F.col("w.at").alias("_at"),
        F.col("w.words").alias("_window"), F.col("w.hashes").alias("_in"),
    )
    banded = windows.select(key, "reach", "_at", "_window", F.posexplode(_bands("_in", "_bands")).alias("band", "value"))
    found = (
        banded.join(F.broadcast(known), ["reach", "band", "value"])
        .withColumn("held", F.array_intersect("own", _shingles("_window")))
        .withColumn("containment", F.size("held") / F.size("own"))
        .filter(F.col("containment") >= CONTAINMENT)
    )
    # Few rows are left: at most one for each document and notice.
    best = found.groupBy(key, "notice", "license").agg(
        F.max(F.struct("containment", "held")).alias("best"), F.min("_at").alias("word_position")
    )
    matches = best.select(key, F.struct("license", "best.containment", "best.held", "word_position").alias("m")).groupBy(key).agg(F.collect_list("m").alias("all"))
    kept = F.expr("""filter(all, a -> not exists(all, b -> a.license != b.license and size(array_except(a.held, b.held)) = 0
        and (size(b.held) > size(a.held) or b.containment > a.containment)))""")
    return (
        matches.select(key, F.explode(kept).alias("m"))
        .groupBy(key, F.col("m.license").alias("license"))
        .agg(F.max("m.containment").alias("containment"), F.min("m.word_position").alias("word_position"))
    )
