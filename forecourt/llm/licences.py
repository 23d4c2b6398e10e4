"""Which licence each file of a source tree is under.

The terms around every word that can open a licence notice are compared with
templates by the cosine of sparse TF-IDF vectors; how common a template's
terms are is counted over all files. Templates are whole headers and the
openings of licence texts, and a passage is as long as the template it meets,
so notices may wrap over lines and stand anywhere in a text. A file without a
notice of its own takes the licence of the nearest directory above it that has
a licence file, found by joining directories on their paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import blocks, words
from forecourt.operators.common import materialise

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
               "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
               "version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_BSD_DISCLAIMER = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
                   "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY")
# Usual notices, headers and openings of licence texts by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the Apache License, Version 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "MIT License. Permission is hereby granted, free of charge",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'],
    "ISC": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License as published by the Free Software Foundation, either version 3",
                _GNU_HEADER.format("General Public License", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU General Public License as published by the Free Software Foundation, either version 2",
                _GNU_HEADER.format("General Public License", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3",
                 _GNU_HEADER.format("Lesser General Public License", "3"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1",
                 _GNU_HEADER.format("Lesser General Public License", "2.1"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3",
                 _GNU_HEADER.format("Affero General Public License", "3"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", _BSD + _BSD_DISCLAIMER],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted",
                     _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission. "
                     + _BSD_DISCLAIMER],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
for _name, _notices in TEMPLATES.items():
    _notices += [f"SPDX-License-Identifier: {_name}{of}" for of in (("", "-only", "-or-later") if "GPL" in _name else ("",))]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
# The terms at which a notice is recognised; a text that has none of them holds no notice.
CUE = re.compile(r"(?i)licen[cs]e|permission|creative commons|redistribution")
ANCHOR = re.compile(r".*licen[cs]e.*|permission|commons|redistribution")
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def _anchors(found: list[str]) -> Iterator[tuple[int, str]]:
    """Where a notice may be recognised, with "license" for all its forms and spellings."""
    for at, term in enumerate(found):
        if ANCHOR.fullmatch(term):
            yield at, term if "licen" not in term or "-" in term else "license"


def _vocabulary() -> list[str]:
    return sorted({t for notices in TEMPLATES.values() for n in notices for t in terms(n)})


def term_rarity(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template term, over the whole texts of all files."""
    vocabulary = _vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([words(b).hash[0] for t in vocabulary for b in blocks(pa.array([t]))])
        order = np.argsort(known)
        held, n = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block)
                at = np.minimum(np.searchsorted(known[order], found.hash), len(known) - 1)
                hit = known[order][at] == found.hash
                pairs = np.unique(found.row[hit] * len(known) + order[at[hit]])
                held += np.bincount(pairs % len(known), minlength=len(known))
                n += block.rows
        yield pa.record_batch([pa.array([*vocabulary, ""]), pa.array([*held.tolist(), n], pa.int64())], ["term", "held"])

    rows = (files.select("text").mapInArrow(count, "term string, held long")
            .groupBy("term").agg(F.sum("held").alias("held")).collect())
    held = {r.term: r.held for r in rows}
    return {t: math.log((1 + held.get("", 0)) / (1 + held.get(t, 0))) + 1 for t in [*vocabulary, ""]}


def notice_matcher(rarity: dict[str, float], least: float):
    """A function from a text to the (licence, similarity) of its most similar notice, or (None, 0.0).

    A template is laid over the text wherever the text has the template's
    first anchor term. Of equally similar notices the longest template counts,
    then the first in the text.
    """
    @lru_cache(maxsize=2_000)
    def vector(passage: tuple[str, ...]) -> tuple[dict[str, float], float]:
        # A word that no template has counts as one that no file has.
        weights = {t: n * rarity.get(t, rarity[""]) for t, n in Counter(passage).items()}
        return weights, math.sqrt(sum(w * w for w in weights.values())) or 1.0

    by_anchor = defaultdict(list)
    for name, notices in TEMPLATES.items():
        for notice in map(terms, notices):
            at, anchor = next(_anchors(notice))
            by_anchor[anchor].append((name, at, len(notice), *vector(tuple(notice))))

    def match(text: str) -> tuple[str | None, float]:
        best = (0.0, 0, None)
        found = terms(text) if CUE.search(text) else []
        for at, anchor in _anchors(found):
            for name, before, size, other, length in by_anchor.get(anchor, ()):
                start = max(at - before, 0)
                weights, norm = vector(tuple(found[start:at - before + size]))
                cosine = round(sum(w * other[t] for t, w in weights.items() if t in other) / (norm * length), 12)
                if (cosine, size) > best[:2]:
                    best = (cosine, size, name)
        return (best[2], best[0]) if best[0] >= least else (None, 0.0)
    return match


def _ancestors(directory: Column) -> Column:
    """A directory and all above it, the root "" included."""
    parts = F.split(directory, "/")
    return F.array_distinct(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))


def licence_scan(files: DataFrame, least: float = 0.6) -> DataFrame:
    """(doc_id, path, licence, similarity, found_in) for every file.

    ``files`` needs ``doc_id``, ``path`` ("/" between directories) and ``text``.
    ``found_in`` is "file" for a notice in the file's own text, the directory
    whose licence file applies ("" is the root), or null where the licence is unknown. Of
    several licence files in one directory the first by name counts. A null
    text has no notice, a null path lies in the root; an empty table gives an empty result.
    """
    rarity = term_rarity(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = notice_matcher(rarity, least)
        for batch in batches:
            found = [match(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("path"), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "path", "own", "similarity"])

    name = F.element_at(F.split("path", "/"), -1)
    scanned = (files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text")
               .mapInArrow(run, "doc_id long, path string, own string, similarity double")
               .withColumn("directory", F.coalesce(F.regexp_extract("path", "^(.*)/[^/]*$", 1), F.lit("")))
               .withColumn("is_licence", F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))))
    scanned = materialise(scanned)
    given = (scanned.where(F.col("is_licence") & F.col("own").isNotNull()).groupBy("directory")
             .agg(F.min(F.struct("path", "own", "similarity")).alias("given"))
             .select(F.col("directory").alias("above"), "given"))
    # Directories, not files, meet the licences: one row each, however many files they hold.
    nearest = (scanned.select("directory").distinct().withColumn("above", F.explode(_ancestors(F.col("directory"))))
               .join(given, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("from")))
    own = F.col("own").isNotNull()
    return (scanned.join(nearest, "directory", "left")
            .select("doc_id", "path", F.coalesce("own", "from.given.own").alias("licence"),
                    F.when(own, F.col("similarity")).otherwise(F.coalesce("from.given.similarity", F.lit(0.0))).alias("similarity"),
                    F.when(own, "file").otherwise(F.col("from.above")).alias("found_in")))
