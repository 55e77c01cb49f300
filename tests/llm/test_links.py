"""Similar texts, aligned tokens and resampling equal plain versions of them."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest

from ticketflow.llm import alignment, minhash, queries, resampling
from samples import prose, table

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()


def plain_groups(sets):
    """Smallest id reachable by links of 85 % or more, comparing all pairs."""
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def family(size):
    """Made-up copies of one text with more and more words changed, so that many are almost similar."""
    words = prose(77, 120).split()
    for k in range(size):
        own = list(words)
        for n in range(k % 9):
            own[(n * 37 + k * 11) % 120] = f"x{k}y{n}" if k % 2 else f"z{(k * n) % 7}"
        yield " ".join(own)


@pytest.mark.parametrize("tile", [4096, 16])
def test_similar_texts_lose_no_link(spark, monkeypatch, odd_rows, tile):
    monkeypatch.setattr(minhash.links_across, "__defaults__", (tile,))
    rows = {r[0]: r for r in odd_rows if r[0] is not None} | {100 + k: (100 + k, t, "en", "s") for k, t in enumerate(family(70))}
    sets = {i: shingles(r[1]) for i, r in rows.items()}
    got = {r.doc_id: (r.n_shingles, r["first"].doc_id) for r in minhash.similar_texts(table(spark, list(rows.values()))).collect()}
    assert got == {i: (len(sets[i]), root) for i, root in plain_groups(sets).items()}


def test_texts_meet_the_largest_group_after_it_took_another_label():
    """Text 2 joins the largest group (1, 10, 11) and then 3; text 5 is like 1 alone."""
    sets = {1: [(0, 100)], 10: [(0, 91), (500, 509)], 11: [(0, 92), (510, 518)], 2: [(0, 92), (300, 308)],
            3: [(0, 84), (300, 308), (400, 408)], 5: [(8, 100), (200, 208)]}
    labels = [1, 1, 1, 2, 3, 5]
    same = [0] * len(sets)
    rows = pa.table({"node": list(sets), "label": labels, "own": same, "low": same, "high": same, "bins": [bytes(2 * minhash.BINS)] * len(sets),
                     "grams": [[x for part in parts for x in range(*part)] for parts in sets.values()]})
    assert {frozenset(map(int, link)) for link in minhash.tile_links(rows, 85)} == {frozenset(x) for x in [(1, 2), (2, 3), (1, 5)]}


def test_odd_rows_of_similar_texts(spark, odd_docs, odd_rows, no_docs):
    assert minhash.similar_texts(odd_docs).count() == len(odd_rows)
    assert minhash.similar_texts(no_docs).count() == 0


def plain_alignment(texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    of = alignment.byte_alphabet()
    spell_a = lambda i: bytes(of[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        sides = [(a.encode(f" {text}", add_special_tokens=False).ids, spell_a), (b.encode(text), spell_b)] if text else []
        if not sides or any(b"".join(map(spell, ids)) != f" {text}".encode() for ids, spell in sides):
            found.append((0, 0, []))
            continue
        ends = [[sum(len(spell(i)) for i in ids[:k + 1]) for k in range(len(ids))] for ids, spell in sides]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        found.append((len(sides[0][0]), len(sides[1][0]), [
            [[i for i, end in zip(ids, own) if low < end <= high] for (ids, _), own in zip(sides, ends)] for low, high in zip(cuts, cuts[1:])]))
    return found


def test_aligned_tokens_equal_whole_text_tokens(spark, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "a  b \n c", "<|endoftext|> é漢😀 don't", "\t x　y ", "</s><unk> <0x41>", prose(5, 60), prose(5, 60), prose(6, 300)]
    expected = plain_alignment(texts, folder)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, a int")
    paths = [os.path.join(folder, f) for f in FILES]
    for r in alignment.align(docs, *paths).collect():
        groups = expected[r.doc_id][2]
        assert (r.a, r.b) == tuple([i for g in groups for i in g[k]] for k in (0, 1))
        assert (r.a_sizes, r.b_sizes) == tuple([len(g[k]) for g in groups] for k in (0, 1))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in expected for g in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in alignment.link_report(docs, *paths).collect():
        n_a, n_b, groups = expected[r.doc_id]
        links = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(r)[1:] == (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                                sum(counts[x] for x in links), sha256(text.encode()).hexdigest() if text else "")
    assert alignment.link_report(no_docs, *paths).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_equals_a_plain_sort(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(resampling, "SLICE", 7)
    monkeypatch.setattr(resampling.radix_ranks, "__defaults__", (7,))
    docs = [(k * 5000 - 9000, prose(k % 40, 10 + k), "en", "s") for k in range(60)] + [(3, None, None, None), (4, "", "en", None)]
    items = [("i1", prose(1, 40)), ("i2", None)]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    own = {i: features(t) for i, t, *_ in docs}
    s, t = Counter(x for _, f in own.values() for x in f), Counter(x for _, text in items for x in features(text)[1])
    gain = [math.floor(1000 * math.log((t[k] + 1) * (s.total() + 10_000) / ((s[k] + 1) * (t.total() + 10_000)))) for k in range(10_000)]
    expected, able = {}, []
    for i, (n, f) in own.items():
        weight = sum(gain[k] for k in f) // len(f) if f else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        able += [(-expected[i][2], i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * 25 // 100]):
        expected[i][3] = rank + 1
    assert {r[0]: list(r)[1:] for r in queries.benchmark_like_sample(spark, str(tmp_path)).collect()} == expected


def test_odd_rows_of_resampling(spark, odd_docs, odd_rows, no_docs):
    target = spark.createDataFrame([(None,)], "text string")
    drawn = [r["rank"] for r in resampling.resample(odd_docs, target, percent=100, least_words=0).collect()]
    assert sorted(drawn) == list(range(1, len(odd_rows) + 1))
    assert resampling.resample(no_docs, target).count() == 0
