"""Licences of files in a tree, from their own notices or from the folders above.

Lines, sentences and runs of a few lines of each file are compared with licence
notices by the cosine of their TF-IDF vectors.  A file without a notice of its own takes the licence that the
nearest folder above it declares in a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import save

#: Notices as projects put them into file headers and licence files.
NOTICES = {
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "Apache License Version 2.0, January 2004",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0 Universal.", "Licensed under CC0 1.0.", "CC0 1.0 Universal",
                "SPDX-License-Identifier: CC0-1.0"],
}
#: Name, version and date of each GNU licence.  Every version counts, as a notice of a missing one would pass for its neighbour.
GNU = {"GPL-3.0": ("General", "3", "29 June 2007"), "GPL-2.0": ("General", "2", "June 1991"),
       "LGPL-3.0": ("Lesser General", "3", "29 June 2007"), "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
       "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
NOTICES |= {code: [
    f"This work is licensed under the GNU {name} Public License, version {version}.",
    f"Licensed under the GNU {name} Public License, version {version}.",
    f"SPDX-License-Identifier: {code}-or-later", f"GNU {name} Public License Version {version}, {date}",
    f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
    f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."]
    for code, (name, version, date) in GNU.items()}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
NOTICES |= {f"CC-{code}-{version}": [
    f"This work is licensed under a Creative Commons {name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {scope} License.",
    f"Licensed under CC {code} {version}.", f"This work is licensed under CC {code} {version}.",
    f"SPDX-License-Identifier: CC-{code}-{version}",
    f"{name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {scope}"]
    for code, name in CREATIVE_COMMONS.items() for version, scope in CREATIVE_COMMONS_VERSIONS.items()}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
SIMILAR = 0.7
#: Most consecutive lines that are compared as one.
LINES = 4
#: Sentences end at a stop, but not that of "v. 2.0", and at a line without letters or digits.
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n"
TERM = "[a-z0-9]+"


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def passages(text: Column) -> Column:
    """Every line, every run of up to :data:`LINES` lines, and every sentence."""
    runs = [F.regexp_extract_all(text, F.lit(rf"(?md)^(?=(.*(?:\n.*){{{more}}}))"), F.lit(1)) for more in range(LINES)]
    return F.array_distinct(F.concat(*runs, F.split(text, SENTENCE_END)))


def notice_weights(files: DataFrame, notices: dict[str, list[str]]) -> tuple[dict[str, float], float, list[tuple]]:
    """Weight of each notice term by the files that have it, that of any other term, and the unit notice vectors."""
    counts = [(name, Counter(re.findall(TERM, text.lower()))) for name, texts in notices.items() for text in texts]
    vocabulary = sorted({t for _, c in counts for t in c})
    known = F.array(*map(F.lit, vocabulary))
    held = files.select(F.explode(F.array_intersect(F.split(F.lower("text"), "[^a-z0-9]+"), known)).alias("term"))
    seen = {r.term: r["count"] for r in held.groupBy("term").count().collect()}  # at most the vocabulary
    total = files.count()
    idf = {t: math.log((total + 1) / (seen.get(t, 0) + 1)) + 1 for t in vocabulary}
    vectors = []
    for k, (name, count) in enumerate(counts):
        size = math.sqrt(sum((n * idf[t]) ** 2 for t, n in count.items()))
        vectors += [(k, name, t, n * idf[t] / size) for t, n in count.items()]
    return idf, math.log(total + 1) + 1, vectors


def telling_terms(vectors: list[tuple], idf: dict[str, float], similar: float) -> list[str]:
    """Terms of which a passage must have one to be ``similar`` to any notice.

    Without enough of its rarest terms, what is left of a unit notice is shorter than
    ``similar``, and no passage can be nearer to the notice than that.
    """
    telling, rest = set(), {}
    for k, _, term, weight in sorted(vectors, key=lambda v: -idf[v[2]]):
        if rest.setdefault(k, 1.0) >= similar ** 2:
            telling.add(term)
            rest[k] -= weight ** 2
    return sorted(telling)


def squares(ordered: Column, weight: Callable[[Column], Column]) -> Column:
    """The sum of (count x weight)^2 over the distinct terms of a sorted array."""

    def add(held: Column, term: Column) -> Column:
        nth = F.when(held["term"] == term, held["nth"] + 1).otherwise(1)
        # 1 + 3 + 5 + ... + (2n - 1) is n squared.
        return F.struct(term.alias("term"), nth.alias("nth"), (held["sum"] + (2 * nth - 1) * weight(term) ** 2).alias("sum"))

    none = F.struct(F.lit("").alias("term"), F.lit(0).alias("nth"), F.lit(0.0).alias("sum"))
    return F.aggregate(ordered, none, add, lambda held: held["sum"])


def own_notices(files: DataFrame, notices: dict[str, list[str]], similar: float) -> DataFrame:
    """path, licence and similarity of the passage of each file that is most like a notice.

    A passage is no nearer to any notice than to its own notice terms.  Its length
    and theirs are added up where it is found, and only passages that may be
    ``similar`` are compared with each notice.
    """
    idf, other, vectors = notice_weights(files, notices)
    telling = rf"(?i)\b({'|'.join(telling_terms(vectors, idf, similar))})\b"
    weights = F.create_map(*[F.lit(x) for pair in idf.items() for x in pair])
    passage = files.where(F.col("text").rlike(telling)).select("path", F.explode(passages(F.col("text"))).alias("passage"))
    passage = (passage.where(F.col("passage").rlike(telling)).select("path", F.sort_array(terms(F.col("passage"))).alias("terms"))
               .select("path", F.filter("terms", lambda t: t.isin(*idf)).alias("known"), F.filter("terms", lambda t: ~t.isin(*idf)).alias("rest"))
               .select("path", "known", squares(F.col("known"), lambda t: F.element_at(weights, t)).alias("near"),
                       squares(F.col("rest"), lambda t: F.lit(other)).alias("far"), F.monotonically_increasing_id().alias("at")))
    # The bound is a little lower than exact, as sums of doubles depend on their order.
    able = passage.where(F.col("near") >= (similar ** 2 - 1e-9) * (F.col("near") + F.col("far")))
    notice = files.sparkSession.createDataFrame([(k, name, t, part * idf[t]) for k, name, t, part in vectors],
                                                "notice int, licence string, term string, part double")
    dots = (able.select("path", "at", F.sqrt(F.col("near") + F.col("far")).alias("norm"), F.explode("known").alias("term"))
            .join(F.broadcast(notice), "term").groupBy("path", "at", "norm", "notice", "licence").agg(F.sum("part").alias("dot")))
    best = F.max(F.struct(F.round(F.col("dot") / F.col("norm"), 6).alias("similarity"), F.col("licence"))).alias("best")
    return (dots.where(F.col("dot") >= similar * F.col("norm"))
            .groupBy("path").agg(best).select("path", "best.licence", "best.similarity"))


def scan_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, similar: float = SIMILAR) -> DataFrame:
    """path, licence, similarity, declared_by of every row of ``files`` (path, text).

    ``declared_by`` is the file itself, the licence file of the nearest folder
    above, or null where no licence is known.  Where a folder has several
    licence files, the one most like a notice counts, then the first licence
    by name.  Null paths and null texts have no licence of their own; rows
    that repeat a path share its licence.  Other columns are kept, unless one is
    named like a result.
    """
    files = files.drop("licence", "similarity", "declared_by")
    own = save(own_notices(files, notices, similar), "notices")
    folder = F.regexp_replace("path", "[^/]*$", "")
    declared = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
                .groupBy(folder.alias("folder"))
                .agg(F.max_by(F.struct("licence", "similarity", "path"), F.struct("similarity", "licence", "path")).alias("from")))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.when(n == 1, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, n - 1), "/"), F.lit("/"))).alias("folder")))
    folders = files.where("path is not null").select(folder.alias("in")).distinct()
    nearest = (folders.select("in", F.col("in").alias("path"))
               .select("in", F.explode(above).alias("up")).select("in", "up.depth", "up.folder")
               .join(declared, "folder").groupBy("in").agg(F.max_by("from", "depth").alias("from")))
    others = [c for c in files.columns if c not in ("path", "text")]
    found = files.select("path", folder.alias("__in"), F.struct(F.lit(0), *others).alias("__others"))
    found = found.join(own.withColumn("declared_by", F.col("path")), "path", "left").join(
        nearest.select(F.col("in").alias("__in"), F.col("from").alias("__from")), "__in", "left")
    return found.select("path", *[F.coalesce(a, f"__from.{b}").alias(a) for a, b in (
        ("licence", "licence"), ("similarity", "similarity"), ("declared_by", "path"))],
        *[F.col("__others")[c].alias(c) for c in others])
