"""Benchmark passages, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from samples import prose, table
from ticketflow.llm import decontamination, near_duplicates, repeats

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_overlaps_equal_a_search_for_every_window(spark, odd_docs, odd_rows):
    a, b = prose(100, 25), prose(101, 12)
    rows = odd_rows + [(50, f"{prose(5, 9)} {a.upper()}, {prose(6, 9)}", "en", "s0"), (51, b, "en", "s0"),
                       (52, f"{a[:60]} | {' '.join(b.split()[:10])} {a}", "en", "s0")]
    items = [(1, a), (2, b), (3, "Ñandú é"), (4, ""), (5, None), (6, f"{prose(7, 4)} {b}"), (None, prose(12, 42))]
    found = decontamination.find_overlaps(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = WORDS.findall(ascii_lower(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).update([] if name is None else [str(name)])
    expected = []
    for doc_id, text, *_ in rows:
        words = WORDS.findall(ascii_lower(text))
        hit, names = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k:k + n])) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[w]
        expected.append((str(doc_id), len(words), len(hit), sorted(names)))
    got = [(str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found.collect()]
    assert sorted(got) == sorted(expected)
    assert any(x[2] for x in expected)


def test_removal_keeps_what_surrounds_a_passage(spark, odd_docs, odd_rows):
    item = prose(100, 25)
    docs = table(spark, odd_rows + [(50, f"{prose(5, 40)}. {item}! {prose(6, 40)}", "en", "s0"), (51, item, "en", "s0")])
    out = decontamination.remove_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[50] == f"{prose(5, 40)}. ! {prose(6, 40)}"
    assert 51 not in texts
    assert Counter(str(r.text) for r in out.where("doc_id < 50 or doc_id is null").collect()) == Counter(str(r[1]) for r in odd_rows)


def brute_fingerprint(text: str | None) -> int:
    words = ascii_lower(text).split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked_groups(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the first one that a chain of links of 3 bits or fewer leads to."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    group = np.arange(len(prints))
    while (group != (lower := np.where(near, group, len(prints)).min(axis=1))).any():
        group = lower
    return group


def test_near_duplicates_equal_all_pairs(spark, odd_rows):
    base = prose(200, 300).split()
    rows = odd_rows + [(100 + k, " ".join(base[:k] + ["x"] + base[k + 1:]), "en", "s0") for k in range(60)]
    found = near_duplicates.near_duplicates(table(spark, rows)).collect()
    prints = np.array([brute_fingerprint(r[1]) for r in rows], dtype=np.uint64)
    group = linked_groups(prints)
    ids = [r[0] for r in rows]
    first = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) if any(
        i is not None for i, h in zip(ids, group) if h == g) else None for g in set(group)}
    expected = sorted((str(i), int(p), str(first[g])) for i, p, g in zip(ids, prints, group))
    assert sorted((str(r.doc_id), r["print"] % (1 << 64), str(r["first"].doc_id)) for r in found) == expected


def test_large_buckets_are_cut_into_tiles_without_losing_links(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 62, 5)
    prints = np.unique([c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in draw.integers(0, 62, (60, 2))])
    links = near_duplicates.bucket_links(spark.createDataFrame([(int(p),) for p in prints], "`print` long"), tile=7)
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    found = [roots.get(int(p), int(p)) for p in prints]
    assert len(set(zip(found, linked_groups(prints)))) == len(set(found)) == len(set(linked_groups(prints))) < len(prints) / 10


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_docs.columns
    assert 1 in ids and not {2, 3} & set(ids) and 7 in ids and 10 not in ids
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def without_repeats(rows):
    """What is left of each text, by looking up every string of 200 bytes."""
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield str(row[0]), len(text), int(gone.sum()), len(decontamination.runs(gone)), kept


def repeats_of(df):
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect())


def test_repeats_equal_a_search_for_every_string(spark, odd_rows, no_docs):
    passage = prose(300, 60)
    rows = odd_rows + [(60, f"é{passage}a", "en", "s0"), (61, f"x {passage}b {passage}", "en", "s0"),
                       (62, "ab" * 400, "en", "s0"), (63, passage[:199], "en", "s0"), (64, passage[3:203], "en", "s0")]
    assert repeats_of(repeats.remove_repeats(table(spark, rows))) == sorted(without_repeats(rows))
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_passage_in_most_documents_is_found_in_all_of_them(spark):
    passage, other = prose(301, 90), prose(302, 70)
    rows = [(k, f"{prose(k, k % 40)}{passage[k % 7:]}{prose(900 + k, k % 5)}" if k % 3 else f"{other}{passage[:150 + k]}", "en", "s0")
            for k in range(150)]
    assert repeats_of(repeats.remove_repeats(table(spark, rows).repartition(5))) == sorted(without_repeats(rows))


def test_places_with_equal_surroundings_meet_once_for_each_task():
    values = np.array([5, 3, 5, 5, 8])
    seen, later = repeats.copies(values)
    assert seen.tolist() == [3, 1, 3, 3, 1]
    assert later.tolist() == [False, False, True, True, False]
