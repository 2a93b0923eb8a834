"""The licence of every file: by its own notices, or else from the nearest folder above it.

Known notices are whole licence texts, their standard headers and short
mentions. Word triples shared with one show where it may stand in a text; as
many words from there are compared with it by the cosine of TF-IDF vectors, so
line breaks and comment signs don't matter. SPDX lines are taken at their word.
A folder has the licence that its licence file states.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supplyline.llm.words import small_batches
from supplyline.session import Workspace

GNU_HEADER = """{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License
as published by the Free Software Foundation{3} version {4} of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2}General Public License for more details."""
GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
# Headers and short mentions by SPDX identifier; whole texts are in the folder licence_texts.
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *((name, GNU_HEADER.format("This program", ":", kind, ", either", version)) for name, kind, version in GNU),
    *((name, f"under the GNU {kind}General Public License, version {version}") for name, kind, version in GNU),
    *((name, f"under the terms of the GNU {kind}General Public License version {version}") for name, kind, version in GNU),
    *((f"CC-{short}-4.0", f"under CC {short} 4.0") for short, _ in CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"under a Creative Commons {long} 4.0 International License") for short, long in CREATIVE_COMMONS),
)
SIMILAR = 0.8
RESERVED = "LicenseRef-All-Rights-Reserved"  # no licence at all; SPDX has no name for it
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"
WORDING = r"(?i)licen[sc]e|rights\W+reserved|permission\W+(is|to)|redistribution\W+and|under\W+cc\W"  # every notice has one of these
TERM = re.compile(r"[a-z][a-z-]*|[0-9]+(?:\.[0-9]+)*")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)", re.I)
ALL_RIGHTS = re.compile(r"\ball\W+rights\W+reserved\b", re.I)


@functools.cache
def known_notices() -> tuple[tuple[str, str], ...]:
    """(SPDX identifier, words) of all whole texts and headers."""
    files = sorted((x for x in resources.files(__package__).joinpath("licence_texts").iterdir() if x.name.endswith(".txt")), key=lambda x: x.name)
    return (*((x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in files), *HEADERS)


def terms(text: str) -> list[str]:
    """Lower-case words and version numbers."""
    return TERM.findall(text.lower())


class Notices:
    """Known notices, found by the word triples in them."""

    def __init__(self, notices):
        self.names, words = [n for n, _ in notices], [terms(t) for _, t in notices]
        self.lengths, self.sets = [len(w) for w in words], [frozenset(w) for w in words]
        # rare words weigh more, by how many notices use them; words of none weigh most
        self.most = math.log(1 + len(words)) ** 2
        self.weight = {t: math.log((1 + len(words)) / n) ** 2 for t, n in Counter(t for s in self.sets for t in s).items()}
        self.norms = [self.norm(s) for s in self.sets]
        self.places = defaultdict(dict)  # triple: where each notice has it first
        for i, w in enumerate(words):
            for at, triple in enumerate(zip(w, w[1:], w[2:])):
                self.places[triple].setdefault(i, at)
        self.places = dict(self.places)

    def norm(self, words) -> float:
        return math.sqrt(sum(self.weight.get(t, self.most) for t in words))

    def best(self, text: str, similar: float) -> tuple[float, int, str] | None:
        """Similarity, length and name of the notice most like a part of the text; of equals, the longest."""
        words = terms(text)
        starts = defaultdict(Counter)  # by notice, how many triples say that it starts there
        for at, triple in enumerate(zip(words, words[1:], words[2:])):
            for i, place in self.places.get(triple, {}).items():
                starts[i][at - place] += 1
        found = []
        for i, counts in starts.items():
            most = max(counts.values())
            tried = {frozenset(words[max(a, 0):max(a + self.lengths[i], 0)]) for a, n in counts.items() if n == most}
            score = max(sum(self.weight[t] for t in self.sets[i] & part) / self.norms[i] / self.norm(part) for part in tried)
            if score >= similar:
                found.append((round(min(score, 1.0), 6), self.lengths[i], self.names[i]))
        return max(found, default=None)


def stated(text: str, notices: Notices, similar: float) -> tuple[int, float, int, str] | None:
    """The licence a text states, after how much that counts: SPDX lines before notices before reserved rights."""
    if line := SPDX.search(text):
        return 2, 1.0, 0, re.sub(r"(?i)(?:-only|-or-later|\+)(?![\w.+-])", "", line[1])
    if best := notices.best(text, similar):
        return 1, *best
    return (0, 1.0, 0, RESERVED) if ALL_RIGHTS.search(text) else None


def best_notices(files: DataFrame, notices=None, similar: float = SIMILAR) -> DataFrame:
    """Per path whose text states a licence or reserves all rights: path, own, similarity."""
    sent = files.sparkSession.sparkContext.broadcast(Notices(notices or known_notices()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [(path, *found) for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist())
                    if (found := stated(text, sent.value, similar))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["path", "kind", "similarity", "length", "own"])

    found = files.where(F.col("text").rlike(WORDING)).select("path", "text").mapInArrow(
        run, "path string, kind long, similarity double, length long, own string")
    return found.groupBy("path").agg(F.max(F.struct("kind", "similarity", "length", "own")).alias("best")).select(
        "path", "best.own", "best.similarity")


def folders(path: Column) -> Column:
    """All folders above a path, the nearest last; '' is the top."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def file_licences(files: DataFrame, work: Workspace, **options) -> DataFrame:
    """Per row of ``files`` (path, text and any others): the others, path, licence, similarity, inherited_from.

    A file's own notice decides, also one that reserves all rights. Without one,
    the licence file in the nearest folder above does, and ``inherited_from`` names that folder. Files without
    either, and rows without a path, have a null licence. Of two equally similar
    notices, and of two licence files in a folder, the name that comes last wins.
    Old columns with the names of new ones are replaced.
    """
    own = work.write(best_notices(files.where("path is not null"), **options), "own")
    here = F.element_at(folders(F.col("path")), -1)
    stated = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
              .groupBy(here.alias("folder")).agg(F.max("own").alias("inherited")))
    # a folder's licence is looked up once, however many files are in it
    places = files.select(here.alias("here")).distinct().where("here is not null")
    above = (places.select("here", F.explode(F.concat(folders(F.col("here")), F.array("here"))).alias("folder")).join(stated, "folder")
             .groupBy("here").agg(F.max(F.struct(F.length("folder").alias("n"), "folder", "inherited")).alias("up")))
    others = [c for c in files.columns if c not in ("path", "text", "licence", "similarity", "inherited_from")]
    out = (files.select(*others, "path", here.alias("_here"))
           .join(own.select("path", F.col("own").alias("_own"), F.col("similarity").alias("_similarity")), "path", "left")
           .join(above.select(F.col("here").alias("_here"), F.col("up").alias("_up")), "_here", "left"))
    return out.select(*others, "path", F.coalesce("_own", "_up.inherited").alias("licence"), F.col("_similarity").alias("similarity"),
                      F.when(F.col("_own").isNull(), F.col("_up.folder")).alias("inherited_from"))
