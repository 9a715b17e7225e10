"""Recognise licence statements by the Dice coefficient over word bigrams.

Windows about as long as a licence template slide over the words of the whole
text, across line breaks. Two sets of bigrams of sizes a and b can't reach a
coefficient t if the smaller one is under t / (2 - t) of the larger, which bounds
the windows' lengths, and a text with fewer bigrams of a template is skipped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {license} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {license} for more details."""


def _gnu(license: str, version: str, what: str = "program") -> tuple[str, ...]:
    """The standard file header, its first sentence, and short statements of a GNU licence."""
    header = _GNU.format(what=what, license=license, version=version)
    return (header, header[: header.index("This", 5)], f"This work is licensed under the GNU {license}, version {version}.",
            f"Licensed under the GNU {license} v{version}.")


#: Standard file headers and short licence statements by SPDX identifier.
STATEMENTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.""",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": ("Released under the ISC License.",),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "MIT": ("Released under the MIT License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
}
FOUND = "array<struct<license:string,similarity:double>>"
WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


@dataclass(frozen=True)
class Template:
    """A licence's name, the bigrams of one of its statements, and how many words they run over."""

    name: str
    grams: frozenset[tuple[str, str]]
    length: int


def _distinct(before: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Number of distinct bigrams among the positions ``at`` in every window, by the window's start."""
    size = len(before) + 1
    first = np.maximum(before[at] + 1, np.maximum(at - width + 1, 0))
    change = np.bincount(first, minlength=size) - np.bincount(at + 1, minlength=size)
    return np.cumsum(change)[: len(before) - width + 1]


def _nearest(before: np.ndarray, hits: np.ndarray, template: Template, least: float) -> tuple[float, float, int, list[int]]:
    """(weight, similarity, width, starts) of the windows nearest to a template."""
    best: tuple = (0.0, 0.0, 0, [])
    at, size = np.flatnonzero(hits), len(template.grams)
    if len(at) < least * size:
        return best
    everywhere = np.arange(len(before))
    low, high = int(np.ceil(least * size)), int(template.length / least)
    widths = {template.length, *range(low, high + 1, max(1, template.length // 16))}
    for width in sorted({min(w, len(before)) for w in widths}):
        common = _distinct(before, at, width)
        dice = 2 * common / (_distinct(before, everywhere, width) + size)
        top = int(dice.argmax())
        if dice[top] > best[1]:
            starts = [top]
            for start in np.flatnonzero(dice == dice[top]).tolist():
                if start >= starts[-1] + width:
                    starts.append(start)
            best = (float(common[top] * dice[top]), float(dice[top]), width, starts)
    return best


def all_licenses(text: str | None, templates: list[Template], places: Mapping[tuple[str, str], list[int]], threshold: float) -> dict[str, float]:
    """Every licence stated in the text with its highest similarity; each passage counts for its nearest licence only."""
    grams, least = bigrams(text or ""), threshold / (2 - threshold)
    shared = Counter(t for gram in set(grams) for t in places.get(gram, ()))
    near = [t for t, count in sorted(shared.items()) if count >= least * len(templates[t].grams)]
    found: dict[str, float] = {}
    if not near:
        return found
    last: dict = {}
    before = np.empty(len(grams), dtype=np.int64)
    for i, gram in enumerate(grams):
        before[i] = last.get(gram, -1)
        last[gram] = i
    hits = {t: np.fromiter((g in templates[t].grams for g in grams), dtype=bool, count=len(grams)) for t in near}
    best = {t: _nearest(before, hits[t], templates[t], least) for t in near}
    while best := {t: b for t, b in best.items() if b[1] >= threshold}:
        top = max(best, key=lambda t: (best[t][0], best[t][1], -t))
        _, similarity, width, starts = best[top]
        name = templates[top].name
        found[name] = max(similarity, found.get(name, 0.0))
        taken = np.zeros(len(grams), dtype=bool)
        for start in starts:
            taken[start : start + width] = True
        for t, (_, _, wide, begins) in best.items():
            hits[t] &= ~taken
            if any(taken[b : b + wide].any() for b in begins):
                best[t] = _nearest(before, hits[t], templates[t], least)
    return found


def prepare(templates: Mapping[str, str | tuple[str, ...]]) -> tuple[list[Template], dict[tuple[str, str], list[int]]]:
    """The templates and, for each bigram, the numbers of those that hold it."""
    known, places = [], defaultdict(list)
    for name, texts in sorted(templates.items()):
        for text in (texts,) if isinstance(texts, str) else texts:
            grams = bigrams(text)
            for gram in set(grams):
                places[gram].append(len(known))
            known.append(Template(name, frozenset(grams), len(grams)))
    return known, dict(places)


def all_templates() -> dict[str, tuple[str, ...]]:
    """The short statements and headers together with the full licence texts."""
    full = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in files("tidemark.llm").joinpath("license_texts").iterdir()}
    return {name: (*STATEMENTS.get(name, ()), *((full[name],) if name in full else ())) for name in STATEMENTS.keys() | full.keys()}


def find_licenses(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] | None = None, threshold: float = 0.8) -> DataFrame:
    """Add ``licenses``, all licences of each whole text with their similarities, the nearest first.

    ``license`` (null if none) and ``similarity`` repeat the nearest one; null texts have none.
    Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prepare(all_templates() if templates is None else templates))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        found = [all_licenses(t, *shared.value, threshold) for t in texts]
        ranked = [sorted(f.items(), key=lambda x: (-x[1], x[0])) for f in found]
        return pd.Series([[{"license": name, "similarity": s} for name, s in r] for r in ranked], dtype=object)

    first = F.get("licenses", F.lit(0))
    docs = docs.drop("license", "similarity", "licenses")
    return docs.withColumn("licenses", scan(F.col("text"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], first["license"].alias("license"),
        F.coalesce(first["similarity"], F.lit(0.0)).alias("similarity"), "licenses")
