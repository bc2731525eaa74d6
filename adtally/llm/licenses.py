"""Licences of files: statements and licence texts by TF-IDF cosine, and inheritance from the nearest directory.

Every line that speaks of rights is compared with each notice: by sentences, as a whole, and with the line below
it.  Usual headers and full licence texts run over many lines and stand among other text, so they count by the
weighted share of their three-word runs that the file holds.  The best match of at least LEAST_COSINE is the file's
licence.  A bare copyright notice only counts where no licence matches, as most licences stand below one.  A file
without a licence takes that of the licence file in its own or its nearest parent directory.  Licence files are known
by their names, or by a text that says little else.

Full texts are in license_texts; those of AGPL-3.0 and the CC-BY licences are missing, so these are known by their
titles, notices and headers.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage
from .words import slices

LEAST_COSINE = 0.5
#: File names of licence files, in lower case and without extension.
LICENSE_FILES = ("license", "licence", "copying", "notice", "unlicense")

#: Usual notices of each licence.
TEMPLATES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0 Universal.", "Dedicated to the public domain under the Creative Commons Zero licence."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
#: Names that count only where no other licence matches.
BARE_NOTICES = ("all-rights-reserved",)

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Usual headers of source files that run over several lines.
HEADERS = {
    "AGPL-3.0": _GNU.format("Affero General Public License", 3),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-2.0": _GNU.format("General Public License", 2),
    "GPL-3.0": _GNU.format("General Public License", 3),
    "LGPL-3.0": _GNU.format("Lesser General Public License", 3),
}

_SPEAKS = re.compile(r"licen[sc]e|copyright|rights reserved|spdx|creative commons|public domain|permission is hereby", re.IGNORECASE)
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def long_texts() -> list[tuple[str, str]]:
    """Licence and text of all usual headers and full licence texts."""
    files = sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return [*HEADERS.items(), *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)]


class LongTexts:
    """Three-word runs of headers and licence texts, weighted by how few of them hold a run."""

    def __init__(self, texts: list[tuple[str, str]]):
        runs = [(name, self._runs(text)) for name, text in texts]
        df = Counter(r for _, held in runs for r in held)
        self.weights = {r: math.log(1 + len(runs) / n) for r, n in df.items()}
        self.texts = [(name, held, self._weight(held)) for name, held in runs]

    @staticmethod
    def _runs(text: str) -> set[tuple[str, ...]]:
        terms = _TERM.findall(text.lower())
        return {*zip(terms, terms[1:], terms[2:])}

    def _weight(self, runs: set[tuple[str, ...]]) -> float:
        return math.fsum(self.weights[r] for r in runs)

    def match(self, text: str, least: float) -> tuple[str | None, float]:
        """The licence of which a text holds most, among those it holds a share of `least` of, and that share."""
        own = self._runs(text) & self.weights.keys()
        held = [(self._weight(own & runs), name, full) for name, runs, full in self.texts] if own else []
        good = [(weight, weight / full, name) for weight, name, full in held if weight >= least * full]
        return max(good)[:0:-1] if good else (None, 0.0)

    def share(self, text: str) -> float:
        """How much of a text stands in headers and licence texts."""
        own = self._runs(text)
        return len(own & self.weights.keys()) / len(own) if own else 0.0


class Templates:
    """TF-IDF vectors of the templates; terms outside them have the greatest weight."""

    def __init__(self, templates: dict[str, list[str]], texts: list[tuple[str, str]] = (), least: float = LEAST_COSINE):
        self.long, self.least = LongTexts(texts), least
        texts = [(name, self._terms(t)) for name, ts in templates.items() for t in ts]
        df = Counter(t for _, terms in texts for t in set(terms))
        self.idf = {t: math.log(1 + len(texts) / n) for t, n in df.items()}
        self.vectors = [(name, self._vector(terms)) for name, terms in texts]

    @staticmethod
    def _terms(text: str) -> list[str]:
        return _TERM.findall(text.lower())

    def _vector(self, terms: list[str]) -> dict[str, float]:
        vector = {t: n * self.idf.get(t, 1.0) for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in vector.values())) or 1.0
        return {t: v / norm for t, v in vector.items()}

    def match(self, text: str) -> tuple[str | None, float]:
        """Best licence and its cosine over all statements in a text; the first in order wins a tie."""
        best = bare = (None, 0.0)
        seen = 0
        for found in _SPEAKS.finditer(text):
            if found.start() < seen:
                continue
            start = text.rfind("\n", 0, found.start()) + 1
            seen = end = (text.find("\n", found.end()) + 1 or len(text) + 1) - 1
            after = (text.find("\n", end + 1) + 1 or len(text) + 1) - 1
            sentences = re.split(r"(?<=[.!?])\s+(?=[A-Z])", text[start:end])
            for part in dict.fromkeys([*(x for x in sentences if _SPEAKS.search(x)), text[start:end], text[start:after]]):
                vector = self._vector(self._terms(part))
                for name, template in self.vectors:
                    cosine = sum(v * vector.get(t, 0.0) for t, v in template.items())
                    if name in BARE_NOTICES:
                        bare = (name, cosine) if cosine > bare[1] else bare
                    elif cosine > best[1] + 1e-9:
                        best = name, cosine
        if seen:
            found = self.long.match(text, self.least)
            best = found if found[1] > best[1] + 1e-9 else best
        return best if best[1] >= self.least or best[1] >= bare[1] else bare

    def says_little_else(self, text: str) -> bool:
        """Whether more than half of a text speaks of rights, by lines, or is licence text."""
        lines = text.split("\n")
        stated = sum(len(line) for line in lines if _SPEAKS.search(line))
        return 2 * stated > sum(map(len, lines)) or self.long.share(text) > 0.5


def _matcher(templates: dict[str, list[str]], long: list[tuple[str, str]], least: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, long, least)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                texts = texts.to_pylist()
                found = [known.match(t) if t else (None, 0.0) for t in texts]
                rows = batch.select(["doc_id", "path"]).slice(first, len(texts))
                names = [n if c >= least else None for n, c in found]
                only = [n is not None and known.says_little_else(t) for n, t in zip(names, texts)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array([min(c, 1.0) for _, c in found], pa.float64()), pa.array(only, pa.bool_())],
                    names=["doc_id", "path", "own_license", "cosine", "only_license"],
                )

    return match


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """doc_id, path, own_license, cosine, inherited_from (a directory) and license for each row of files (doc_id, path, text).

    cosine is the match's, or the share of a header or licence text that the file holds.  Given templates replace those
    texts too.

    license is own_license, or else that of the nearest directory on the path that has a licence file: one with a usual
    name, or with more than half of its text about its licence.  If a directory has several, the closest match counts, then the first by name.  Null and empty texts have no licence of their own,
    and a null path inherits nothing.  Repeated rows each get a row.
    """
    found = files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text").mapInArrow(
        _matcher(templates or TEMPLATES, [] if templates else long_texts(), least), "doc_id long, path string, own_license string, cosine double, only_license boolean"
    )
    found = cut_lineage(found)  # three steps read the matches, which cost far more than their few bytes
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    name = F.lower(F.regexp_replace(F.element_at(parts, -1), r"\.[^.]*$", ""))
    holders = (
        found.where(F.col("own_license").isNotNull() & (name.isin(*LICENSE_FILES) | F.col("only_license")))
        .groupBy(F.element_at(folders, -1).alias("folder"))
        .agg(F.min_by("own_license", F.struct(-F.col("cosine"), "own_license")).alias("folder_license"))
    )
    # each directory is looked up once, not once for each of its files
    places = found.where("own_license is null and path is not null").select(F.element_at(folders, -1).alias("at"), folders.alias("up")).distinct()
    nearest = (
        places.select("at", F.posexplode("up").alias("depth", "folder"))
        .join(holders, "folder")
        .groupBy("at")
        .agg(F.max(F.struct("depth", "folder", "folder_license")).alias("near"))
        .select("at", F.col("near.folder").alias("inherited_from"), F.col("near.folder_license").alias("inherited"))
    )
    none = F.col("own_license").isNull()
    joined = found.join(nearest, none & (F.element_at(folders, -1) == F.col("at")), "left")
    return joined.select("doc_id", "path", "own_license", "cosine", "inherited_from", F.coalesce("own_license", "inherited").alias("license"))
