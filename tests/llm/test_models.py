"""Learned operators: held-out accuracy, exact counts, and rows that tend to break things."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from samples import prose, table
from ticketflow.llm import language, language_model, licences, quality, rules


def test_quality_scores_separate_unseen_documents(spark, odd_rows, no_docs):
    good = [(i, prose(i, 80), "en", "s0") for i in range(1000, 1150)]
    bad = [(i, prose(i, 80).replace(" ", " ### "), "en", "s0") for i in range(2000, 2100)]
    labels = spark.createDataFrame([(r[0], r[0] < 2000) for r in good + bad] + [(None, True), (1000, None)],
                                   "doc_id long, good boolean").select("doc_id", F.col("good").cast("int").alias("label"))
    docs = table(spark, good + bad + odd_rows)
    scores = quality.score_documents(docs, labels, F.col("doc_id") % 3 > 0).collect()
    assert len(scores) == len(good + bad + odd_rows) and all(0 <= r.score <= 1 for r in scores)
    unseen = [r for r in scores if r.doc_id and r.doc_id >= 1000 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.3) == (r.doc_id < 2000) for r in unseen) > 0.95 * len(unseen)
    assert quality.score_documents(no_docs, labels, F.lit(True)).count() == 0
    assert {r.score for r in quality.score_documents(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_isotonic_levels_never_fall():
    _, levels = quality.isotonic([0, 1, 2, 3], [1, 0, 2, 1], [2, 1, 2, 2])
    assert all(a <= b for a, b in zip(levels, levels[1:]))


def test_languages_of_unseen_texts(spark, odd_rows, no_docs):
    # Two made-up languages that differ in their letters.
    other = str.maketrans("abcdefghij", "klmnopéstu")
    rows = [(i, prose(i, 12).translate(other) if i % 2 else prose(i, 12), "xx" if i % 2 else "yy", "s0") for i in range(100, 180)]
    found = {r.doc_id: r for r in language.identify(table(spark, rows + [(1, None, "xx", ""), (2, "12 # 3", "xx", "")]),
                                                    (F.col("doc_id") % 5 > 0) & (F.col("doc_id") > 2)).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows)
    assert found[1].lang_pred == found[2].lang_pred == "und"
    assert language.identify(no_docs, F.lit(True)).count() == 0


def test_code_lengths_are_probabilities():
    import numpy as np

    counts = np.random.default_rng(0).poisson(0.01, (language.SYMBOLS,) * 4)
    chance = 2.0 ** -language.code_lengths(counts).astype(float)
    assert np.allclose(chance.sum(axis=-1), 1, atol=1e-4)


def test_rules_count_exactly_and_reject_outliers(spark, odd_rows, no_docs):
    rows = odd_rows + [(i, prose(i, 90), "en", "s0") for i in range(100, 200)]
    rows += [(300, prose(1, 90).replace(" ", "#$% "), "en", "s0"), (301, "a b c " * 40, "en", "s0"), (302, "x y\nx y\n\nz", "en", "s0")]
    found = {r.doc_id: r for r in rules.judge(table(spark, rows)).collect()}
    assert found[301].n_repeat_words == 120 and found[301].base_failed
    assert (found[302].n_dup_lines, found[302].n_words, found[302].word_chars) == (1, 5, 5)
    assert not found[300].base_failed and not found[300].kept and found[300].n_symbols == 89 * 3
    assert all(found[i].kept for i in range(100, 200))
    assert not found[1].kept and found[1].n_words == 0
    assert rules.judge(no_docs).count() == 0


def test_rules_reject_similar_bad_texts_that_are_nearly_half_of_a_source(spark):
    # Made-up junk: prose with symbols between the words.
    good = [(i, prose(i, 60 + i % 90), "en", "s0") for i in range(300)]
    bad = [(i, prose(i, 60 + i % 90).replace(" ", " #$% "), "en", "s0") for i in range(1000, 1200)]
    found = rules.judge(table(spark, good + bad)).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {r[0] for r in good}


def test_language_model_counts_and_probabilities(spark, odd_rows, no_docs):
    rows = odd_rows + [(i, " ".join(["the", "cat", "sat"] * (i % 7)), "en", "s0") for i in range(500, 600)]
    docs = table(spark, rows)
    for common in (5, 100_000):
        found = language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 4 > 0, F.lit(True)), common).collect()
        tokens = [((r[1] or "").encode().lower().split() + [b""], r[0]) for r in rows]
        counts = Counter(w for t, i in tokens if i is None or i % 4 for w in t)
        total = sum(counts.values()) + len(counts) + 1
        expected = sorted((str(i), len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / total) for w in t), 4))
                          for t, i in tokens)
        assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
        unseen = [r for r in found if r.doc_id and r.doc_id >= 500 and r.doc_id % 4 == 0]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Some words.\nReleased under the MIT License."), ("a/b/x.txt", "nothing"), ("a/b/c/COPYING", "SPDX-License-Identifier: MPL-2.0"),
             ("a/b/c/y.txt", None), ("a/b/c/z.txt", "licensed under the apache license version 2.0"), ("q.txt", "the version of a license"), (None, "x"),
             ("ab/x.txt", "")]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.declared_by) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.txt": ("MIT", "a/LICENSE"), "a/b/c/COPYING": ("MPL-2.0", "a/b/c/COPYING"),
        "a/b/c/y.txt": ("MPL-2.0", "a/b/c/COPYING"), "a/b/c/z.txt": ("Apache-2.0", "a/b/c/z.txt"), "q.txt": (None, None),
        None: (None, None), "ab/x.txt": (None, None)}
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_creative_commons_notices_outrank_the_licence_of_the_folder(spark):
    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    files = [("a/LICENSE", "This work is licensed under the GNU General Public License, version 3.")]
    for code, name in names.items():
        files += [(f"a/short/{code}", f"Some words.\nLicensed under CC {code} 4.0."), (f"a/older/{code}", f"This work is licensed under CC {code} 3.0"),
                  (f"a/long/{code}", f"This work is licensed under a Creative Commons {name} 4.0 International License.\nMore words.")]
    found = {r.path: (r.licence, r.declared_by) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found.pop("a/LICENSE") == ("GPL-3.0", "a/LICENSE")
    assert found == {p: (f"CC-{p.split('/')[2]}-{'3.0' if 'older' in p else '4.0'}", p) for p, _ in files[1:]}


def test_licences_are_found_in_headers_and_licence_files(spark):
    # Made-up files with the standard wordings.
    header = ("# Copyright (C) 2020 A. Writer\n#\n# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\n#\nsome words")
    files = {"a/x.py": (header.format(3), "GPL-3.0"), "a/y.py": (header.format(2), "GPL-2.0"),
             "b/LICENSE": ("   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
             "c/LICENSE": ("\n    Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/", "Apache-2.0"),
             "d/LICENSE": ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", "MPL-2.0"),
             "e/x.txt": ("Some words.\nReleased under the MIT License. Copyright (c) 2020 A. Writer and others.", "MIT"),
             "b/x.txt": ("words", "GPL-3.0"), "c/x.txt": ("words", "Apache-2.0"), "d/x.txt": ("words", "MPL-2.0")}
    rows = [(path, text) for path, (text, _) in files.items()]
    found = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: licence for path, (_, licence) in files.items()}


def test_passages_of_files_with_one_path_stay_apart(spark):
    rows = [("a/x", "Released under the MIT License."), ("a/x", "The license that was released for MIT is kept under many other words of this long line on gardens")]
    found = licences.scan_licences(spark.createDataFrame(rows, "path string, text string"), similar=0.9).collect()
    assert [(r.licence, r.similarity) for r in found] == [("MIT", 1.0)] * 2


def test_language_model_learns_which_words_follow_which(spark):
    # Made-up texts: "left" is always followed by "up", "right" by "down"; all four are equally frequent.
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(["left up", "right down"]) for _ in range(40)), "en", "s0") for i in range(200)]
    rows += [(1000, "left up right down " * 10, "en", "s0"), (1001, "left down right up " * 10, "en", "s0")]
    found = {r.doc_id: r for r in language_model.score_texts(table(spark, rows), F.col("doc_id") < 1000).collect()}
    assert math.isclose(found[1000].base_score, found[1001].base_score)
    assert found[1000].score > found[1001].score + 5


def test_choices_are_probabilities():
    import numpy as np

    sizes = np.array([5, 1, 9, 2, 2, 7, 1])
    choices = language_model.Choices(sizes, np.array([0, 0, 0, 1, 1, 1, 2]), 1)
    at, steps = choices.of(np.arange(len(sizes)))
    chance = 1 / (1 + np.exp(np.where(choices.up[at], -choices.odds[at], choices.odds[at])))
    product = [np.prod(c) for c in np.split(chance, np.cumsum(steps)[:-1])]
    assert np.allclose(product, sizes / np.array([15, 15, 15, 11, 11, 11, 1]), atol=1e-6)
