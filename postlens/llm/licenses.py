"""License scans over a tree of files.

Every file is compared with short license notices by TF-IDF cosine: each of its
lines, neighbouring lines that look like one notice, and the file as a whole. Files
without a notice of their own take the license of the nearest folder above them that
holds a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.texts import column, staged, with_text_columns

#: Cosine from which a text counts as a notice.
MIN_SIMILARITY = 0.7

#: Names of files whose license holds for their whole folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|copyright)([.-].*)?$"

#: Short notices by which works name their license, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "Proprietary": "All rights reserved.",
}

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


class NoticeMatcher:
    """TF-IDF vectors of the notices, and the best match for a text."""

    def __init__(self, notices: dict[str, str]):
        words = {name: Counter(_WORD.findall(text.lower())) for name, text in notices.items()}
        seen = Counter(w for counts in words.values() for w in counts)
        self.weight = {w: 1 + math.log((1 + len(notices)) / (1 + n)) for w, n in seen.items()}
        self.unknown = 1 + math.log(1 + len(notices))
        self.by_word: dict[str, list[tuple[str, float]]] = {}
        for name, counts in sorted(words.items()):
            length = math.sqrt(sum((n * self.weight[w]) ** 2 for w, n in counts.items()))
            for w, n in counts.items():
                self.by_word.setdefault(w, []).append((name, n * self.weight[w] / length))

    def telling_words(self) -> list[str]:
        """Words of which every text that reaches ``MIN_SIMILARITY`` holds at least one.

        A cosine can't exceed the length of the part of the notice's unit vector that both share,
        so a notice's short, common words may be left out as long as they add up to less.
        """
        parts: dict[str, list[tuple[float, str]]] = {}
        for w, found in self.by_word.items():
            for name, value in found:
                parts.setdefault(name, []).append((value, w))
        telling = {w for w in self.by_word if len(w) > 4}
        for values in parts.values():
            short = sorted((value, w) for value, w in values if w not in telling)
            while math.sqrt(sum(value**2 for value, _ in short)) >= MIN_SIMILARITY - 0.01:
                telling.add(short.pop()[1])
        return sorted(telling)

    def best(self, text: str) -> tuple[float, str | None]:
        """Greatest cosine with a notice, and whose; ties go to the name that sorts first."""
        counts = Counter(_WORD.findall(text.lower()))
        length = math.sqrt(sum((n * self.weight.get(w, self.unknown)) ** 2 for w, n in counts.items()))
        sums: Counter = Counter()
        for w, n in counts.items():
            for name, value in self.by_word.get(w, ()):
                sums[name] += value * n * self.weight[w] / length
        return max(((v, name) for name, v in sums.items()), key=lambda x: (round(x[0], 9), [-ord(c) for c in x[1]]), default=(0.0, None))


def scan_notices(files: DataFrame, notices: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Add ``own_license`` and ``similarity``: the notice that a file's text comes closest to.

    Both describe the best match from ``MIN_SIMILARITY`` up; otherwise, and for null and
    empty texts, the license is null and the similarity 0.
    """
    matcher = NoticeMatcher(notices or NOTICES)
    pattern = r"(?i)\b(" + "|".join(map(re.escape, matcher.telling_words())) + r")\b"

    def scan(value: str) -> tuple[float, str | None]:
        found, run = matcher.best(value), []
        for line in [*value.split("\n"), ""]:
            match = matcher.best(line)
            found = max(found, match, key=lambda x: x[0])
            if match[0] >= MIN_SIMILARITY / 3:
                run.append(line)
            else:
                if len(run) > 1:
                    found = max(found, matcher.best(" ".join(run)), key=lambda x: x[0])
                run = []
        return found if found[0] >= MIN_SIMILARITY else (0.0, None)

    def compute(texts: pa.Array) -> list:
        likely = pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_pylist()
        found = [scan(t.as_py()) if hit else (0.0, None) for t, hit in zip(texts, likely, strict=True)]
        return [[name for _, name in found], [min(1.0, value) for value, _ in found]]

    return with_text_columns(files, "own_license string, similarity double", compute, text, [c for c in files.columns if c != text])


def resolve_licenses(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """Add each file's ``license`` and ``license_folder``, the folder it was taken from (null for its own notice).

    ``path`` uses slashes. A folder with several license files has the license that the closest
    match names, then the one that sorts first. Files under no licensed folder and without a
    notice have a null license; so have files with a null path unless they hold a notice. The
    text isn't returned; input columns named like a result are replaced.
    """
    scanned = scan_notices(files, notices, text)
    scanned = scanned.drop("license", "license_folder").withColumn("__folder", F.regexp_replace(column(path), "(^|/)[^/]*$", ""))
    scanned = staged(scanned, "license-scan")
    name = F.substring_index(column(path), "/", -1)
    holders = scanned.where(name.rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
    folders = holders.groupBy(F.col("__folder").alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("far"), F.col("own_license").alias("license"))).alias("best")
    )
    parts = F.split("__folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    asked = scanned.where(F.col("own_license").isNull() & F.col("__folder").isNotNull()).select("__folder").distinct()
    nearest = (
        asked.withColumn("above", F.explode(F.array_distinct(above)))
        .join(folders, "above")
        .groupBy("__folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best.license")).alias("nearest"))
    )
    joined = scanned.join(nearest, "__folder", "left")
    own = F.col("own_license").isNotNull()
    return joined.select(
        *[column(c) for c in scanned.columns if c != "__folder"],
        F.coalesce("own_license", "nearest.license").alias("license"),
        F.when(~own, F.col("nearest.above")).alias("license_folder"),
    )
