"""License scan: match notices to license templates, then inherit along directories.

Templates are license names, SPDX tags, standard source headers and full license texts.  A
template is compared with every passage of its own length by the cosine of TF-IDF vectors, so
a notice is found in a longer line, a comment block or a whole license file alike.  A file
without a notice takes the license of its nearest ancestor directory that has a license file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import write_table

#: Names by SPDX identifier, as notices and titles write them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License Version 2, June 1991", "GNU GPL version 2", "GPLv2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007", "GNU GPL version 3", "GPLv3", "GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999", "LGPLv2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007", "LGPLv3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007", "AGPLv3", "AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0"],
} | {
    f"CC-{short}-4.0": [f"CC {short} 4.0", f"Creative Commons {long} 4.0 International License", f"{long} 4.0 International"]
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
HEADERS = {
    "GPL-2.0": GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", "3"),
}
#: Names, tags and headers by SPDX identifier; ``full_texts`` has the licenses themselves.
#: An identifier of a single word, such as MIT, is too common a word to stand for itself.
TEMPLATES = {
    k: [*names, f"SPDX-License-Identifier: {k}", *([k] if "-" in k else []), *([HEADERS[k]] if k in HEADERS else [])]
    for k, names in NAMES.items()
}
#: Tasks that share the files of one folder.
FOLDER_PARTS = 8
NOTICE = r"(?i)licen[sc]e|copyright|spdx-|public domain|permission is hereby|redistribution and use|\b[al]?gpl|\bcc0\b|\bcc[ -]by\b"
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.-][^/]*)?$"
#: Up to this many terms a template must share its most telling ones with the notice.
SHORT_TERMS = 20


def full_texts() -> dict[str, list[str]]:
    """The full license texts by SPDX identifier."""
    return {p.stem: [p.read_text(encoding="utf-8")] for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


class NoticeMatcher:
    """Finds the template that some passage of a text is most like."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        read = sorted({(k, tuple(TERM.findall(t.lower()))) for k, texts in templates.items() for t in texts})
        read = [(k, terms) for k, terms in read if terms]
        spread = Counter(term for _, terms in read for term in set(terms))
        self.ids = {term: i for i, term in enumerate(sorted(spread))}
        # The last weight is that of words which no template uses.
        self.idf = np.array([np.log((1 + len(read)) / (1 + spread[t])) + 1 for t in self.ids] + [np.log(1 + len(read)) + 1])
        owners = Counter(term for _, term in {(k, term) for k, terms in read if len(terms) <= SHORT_TERMS for term in terms})
        self.templates = []
        for license_id, terms in read:
            weights = np.zeros(len(self.idf))
            for term, n in Counter(terms).items():
                weights[self.ids[term]] = n * self.idf[self.ids[term]]
            rarest = min(owners[t] for t in terms)
            telling = [self.ids[t] for t in set(terms) if owners[t] == rarest] if len(terms) <= SHORT_TERMS else []
            self.templates.append((license_id, len(terms), weights / np.linalg.norm(weights) * self.idf, telling))

    def _norms(self, terms: list[str], squares: list[float], size: int) -> np.ndarray:
        """Vector lengths of all passages of ``size`` terms, whose squared weights are given."""
        seen, total, norms = Counter(), 0.0, []
        for i, term in enumerate(terms):
            total += squares[i] * (2 * seen[term] + 1)
            seen[term] += 1
            if i >= size:
                old = terms[i - size]
                seen[old] -= 1
                total -= squares[i - size] * (2 * seen[old] + 1)
            if i >= size - 1:
                norms.append(total)
        return np.sqrt(norms)

    def best(self, text: str) -> tuple[str | None, float | None]:
        """License and similarity; of equal ones the first in the text, then the first identifier."""
        terms = TERM.findall(text.lower())
        words = np.array([self.ids.get(t, len(self.ids)) for t in terms], dtype=np.int64)
        squares = (self.idf[words] ** 2).tolist()
        present, norms, found = set(words.tolist()), {}, []
        for license_id, length, weights, telling in self.templates:
            if not len(words) or not present.issuperset(telling):
                continue
            size = min(length, len(words))
            sums = lambda values: (total := np.concatenate([[0.0], np.cumsum(values)]))[size:] - total[: len(total) - size]
            if size not in norms:
                norms[size] = self._norms(terms, squares, size)
            scores = np.round(sums(weights[words]) / norms[size], 6)
            for term in telling:
                scores[sums(words == term) < 0.5] = 0
            at = int(scores.argmax())
            if scores[at] >= self.least:
                found.append((-scores[at], at, license_id))
        return (min(found)[2], float(-min(found)[0])) if found else (None, None)


def match_notices(files: DataFrame, id_col: str, text_col: str, templates: dict[str, list[str]] | None = None, least: float = 0.6) -> DataFrame:
    """The best template of every file: id, license and similarity, from its whole text.

    Without ``templates`` these are ``TEMPLATES`` and the full texts.  Term weights come from
    the templates; words that no template uses lower the cosine as the rarest terms do.  Files
    below ``least`` are not in the result.
    """
    if templates is None:
        full = full_texts()
        templates = {k: texts + full.get(k, []) for k, texts in TEMPLATES.items()}

    @F.pandas_udf("license string, similarity double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = NoticeMatcher(templates, least)
        for texts in batches:
            yield pd.DataFrame([matcher.best(t) for t in texts], columns=["license", "similarity"]).astype({"license": object, "similarity": float})

    found = files.filter(F.col(text_col).rlike(NOTICE)).select(F.col(id_col).alias("id"), match(text_col).alias("m")).filter("m.license is not null")
    best = found.groupBy("id").agg(F.min(F.struct((-F.col("m.similarity")).alias("s"), "m.license")).alias("b"))
    return best.select("id", F.col("b.license").alias("license"), (-F.col("b.s")).alias("similarity"))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", templates: dict[str, list[str]] | None = None) -> DataFrame:
    """id, path, license, similarity and licensed_by of every file.

    ``licensed_by`` is ``notice`` when the file itself holds one, else the path of the license
    file in its nearest ancestor directory (the smallest path on ties), else null with the
    license.  A null path has no ancestors; a null text has no notice.
    """
    found = match_notices(files, id_col, text_col, templates)
    named = write_table(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path")).join(found, "id", "left"), "noticed-licenses")
    split = F.split("path", "/")
    folder = F.array_join(F.slice(split, 1, F.greatest(F.size(split) - 1, F.lit(0))), "/")
    holders = named.filter(F.element_at(split, -1).rlike(LICENSE_FILE) & F.col("license").isNotNull())
    holders = holders.groupBy(folder.alias("folder")).agg(F.min(F.struct("path", "license", "similarity")).alias("from"))

    folders = named.filter("license is null and path is not null").select(folder.alias("own")).distinct()
    depth = F.size(F.split("own", "/"))
    ancestors = folders.select("own", F.explode(F.sequence(F.lit(0), depth)).alias("depth"))
    ancestors = ancestors.withColumn("folder", F.array_join(F.slice(F.split("own", "/"), F.lit(1), F.col("depth")), "/"))
    nearest = ancestors.join(holders, "folder").groupBy("own").agg(F.max_by("from", "depth").alias("from"))
    # The files of one folder, and those that need none, are dealt over several tasks.
    nearest = nearest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FOLDER_PARTS - 1))))
    dealt = named.withColumn("own", F.when(F.col("license").isNull(), folder)).withColumn("part", F.pmod(F.xxhash64("id", "path"), F.lit(FOLDER_PARTS)).cast("int"))
    joined = dealt.join(nearest, ["own", "part"], "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("path"), F.coalesce("license", "from.license").alias("license"), F.coalesce("similarity", "from.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), "notice").otherwise(F.col("from.path")).alias("licensed_by"),
    )
