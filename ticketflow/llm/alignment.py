"""Two tokenizers' tokens of the same text, aligned at the bytes where both end one.

Texts are cut at the spaces between words, where both tokenizers begin anew, so
each distinct word of a batch is tokenized once.  The tokens of a batch lie flat in Arrow
arrays.  Looking up each token's bytes
gives the text back, which proves a tokenization complete, and running sums of
their lengths say where each token ends.  Joining both sides on document and end
cuts every text into groups; the last tokens of a group end together and are
linked.  How often the corpus links two ids shows which tokens stand for the same.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import rows_at_once, save, small_batches

#: Texts whose distinct words are tokenized together.
ROWS = 1000
#: Words tokenized in one call; both tokenizers slow down on longer texts.
WORDS = 500
#: Texts whose token ends are joined at a time.
JOINED = 200
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: A space between two words.  Both kinds of vocabulary begin a new token there, with the space.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteLevel:
    """A byte-level tokenizer, from its JSON file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            special = {t["id"] for t in json.load(file).get("added_tokens", [])}
        of = byte_alphabet()
        ids = {i: token for token, i in self.model.get_vocab(with_added_tokens=True).items()}
        self.bytes = pa.array([ids[i].encode() if i in special else bytes(map(of.__getitem__, ids[i])) if i in ids else b""
                               for i in range(max(ids) + 1)], pa.large_binary())

    def encode(self, text: str) -> list[int]:
        return self.model.encode(" " + text, add_special_tokens=False).ids


class Pieces:
    """A sentence piece model; it puts a space before the text by itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = pa.array([
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.model.get_piece_size())], pa.large_binary())

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def word_tokens(side: ByteLevel | Pieces, words: pa.Array) -> pa.ListArray:
    """The token ids of every word, with the space before it."""
    # Words that begin or end a text with white space would run into their neighbours.
    plain = pc.match_substring_regex(words, r"^\S(?s:.*[^ ])?$").to_numpy(zero_copy_only=False)
    together = words.filter(pa.array(plain))
    ids = np.array([i for low in range(0, len(together), WORDS) for i in side.encode(" ".join(together[low:low + WORDS].to_pylist()))],
                   dtype=np.int32)
    ends = np.cumsum(pc.binary_length(side.bytes.take(pa.array(ids))).to_numpy())
    word_ends = np.cumsum(pc.binary_length(together).to_numpy().astype(np.int64) + 1)
    cuts = np.searchsorted(ends, word_ends, side="right")
    apart = [side.encode(w) for w in words.filter(pa.array(~plain)).to_pylist()]
    sizes = np.zeros(len(words), dtype=np.int64)
    sizes[plain], sizes[~plain] = np.diff(cuts, prepend=0), list(map(len, apart))
    flat = np.zeros(sizes.sum(), dtype=np.int32)
    inside = np.repeat(plain, sizes)
    flat[inside], flat[~inside] = ids[:inside.sum()], [i for own in apart for i in own]
    return lists(flat, sizes)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def cut_words(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and where each text begins and the last one ends."""
    parts = [CUT.split(t) if t else [] for t in texts]
    return pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode(), np.append(0, np.cumsum(list(map(len, parts))))


def token_ends(side: ByteLevel | Pieces, tokens: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each token ends in its text, and which texts are not what their tokens spell."""
    spelt = side.bytes.take(pa.array(tokens))
    ends = np.append(0, np.cumsum(pc.binary_length(spelt).to_numpy()))
    bounds = ends[np.append(0, np.cumsum(sizes))]
    joined = memoryview(spelt.buffers()[2] or b"").cast("B")
    other = [joined[a:b] != text for a, b, text in zip(bounds, bounds[1:], texts)]
    return ends[1:] - np.repeat(bounds[:-1], sizes), np.array(other, dtype=bool)


def aligned(texts: list[bytes], sides: list[ByteLevel | Pieces], tokens: list[pa.ListArray]) -> list[pa.Array]:
    """For each side its token ids, then for each side how many of them each group has.

    ``tokens`` has both sides' ids for every text, ``texts`` what they should spell.
    """
    ids = [own.flatten().to_numpy() for own in tokens]
    sizes = [np.diff(own.offsets.to_numpy()) for own in tokens]
    ends, other = zip(*(token_ends(*side, texts) for side in zip(sides, ids, sizes)))
    whole = ~(other[0] | other[1])
    tables, found = [], []
    for k in (0, 1):
        text = np.repeat(np.arange(len(texts)), sizes[k])
        kept = whole[text]
        found.append(lists(ids[k][kept], np.where(whole, sizes[k], 0)))
        tables.append(pa.table({"text": text[kept], "end": ends[k][kept], f"token{k}": np.arange(kept.sum(), dtype=np.int32)}))
    met = tables[0].join(tables[1], ["text", "end"], join_type="inner", use_threads=False)
    # No token is empty, so on each side just one ends there, and both orders agree.
    groups = np.bincount(met["text"].to_numpy(), minlength=len(texts))
    return found + [lists(np.diff(np.sort(met[f"token{k}"].to_numpy()), prepend=-1), groups) for k in (0, 1)]


def align_texts(texts: list[str | None], sides: list[ByteLevel | Pieces]) -> Iterator[list[pa.Array]]:
    """:func:`aligned` for a few texts at a time; their distinct words are tokenized together."""
    words, starts = cut_words(texts)
    known = [word_tokens(side, words.dictionary) for side in sides]
    for low in range(0, len(texts), JOINED):
        own = texts[low:low + JOINED]
        cuts = starts[low:low + len(own) + 1]
        taken = [k.take(words.indices[cuts[0]:cuts[-1]]) for k in known]
        tokens = [pa.ListArray.from_arrays(t.offsets.take(pa.array(cuts - cuts[0])), t.flatten()) for t in taken]
        yield aligned([f" {t}".encode() if t else b"" for t in own], sides, tokens)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, ``a`` and ``b`` (token ids of both tokenizers), ``a_sizes`` and ``b_sizes`` (tokens in each group) of every row.

    ``byte_level`` and ``pieces`` are the vocabulary files, which every executor
    must have.  A text that is null or empty, or that either side does not spell out
    byte by byte after a space, has no tokens.  Repeated rows stay; other columns
    are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [ByteLevel(byte_level), Pieces(pieces)]
        for batch in small_batches(batches, ROWS):
            low = 0
            for found in align_texts(batch.column(1).to_pylist(), sides):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(found[0])), *found],
                                                 names=["doc_id", "a", "b", "a_sizes", "b_sizes"])
                low += len(found[0])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>")


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list begins and the last one ends."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def written(found: list[pa.Array], names: pa.Array) -> Iterator[memoryview]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` has every id followed by each of ``,|;``."""
    (a, a_at), (b, b_at) = map(flat, found[:2])
    a_sizes, b_sizes = (flat(sizes)[0].astype(np.int64) for sizes in found[2:])
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    tokens = np.zeros(len(a) + len(b), dtype=np.int64)
    a_names, b_names = a.astype(np.int64) * 3, b.astype(np.int64) * 3
    a_names[a_ends - 1] += 1
    b_names[b_ends - 1] += 2
    tokens[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_names
    tokens[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_names
    text = names.take(pa.array(tokens))
    ends = np.frombuffer(text.buffers()[1], dtype=np.int64)[a_at + b_at] if len(tokens) else np.zeros(len(a_at), dtype=np.int64)
    joined = memoryview(text.buffers()[2] or b"").cast("B")
    return (joined[low:max(low, high - 1)] for low, high in zip(ends, ends[1:]))


def linked(found: list[pa.Array], partners: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Each text's different links, as ``a * partners + b``, and how often it has each: the last tokens of its groups."""
    a, b = (flat(tokens)[0][np.cumsum(flat(sizes)[0], dtype=np.int64) - 1].astype(np.int64) for tokens, sizes in zip(found, found[2:]))
    sizes = np.diff(found[2].offsets.to_numpy())
    span = (a.max(initial=0) + 1) * partners
    links, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * span + a * partners + b, return_counts=True)
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(links // span, minlength=len(sizes)))), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(links % span)), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))


def count_links(found: DataFrame) -> DataFrame:
    """(link, n): how many links of the whole corpus hold each pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"link": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            own = pa.table({"link": batch.column(0).flatten(), "n": batch.column(1).flatten().cast(pa.int64())})
            held = pa.concat_tables([held, own]).group_by("link", use_threads=False).aggregate([("n", "sum")])
            held = pa.table({"link": held["link"], "n": held["n_sum"]})
        yield from held.to_batches()

    return found.select("links", "times").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def link_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every row.

    Texts are aligned as by :func:`align`.  A link's count is how many links of the
    corpus hold its two ids; ``n_best`` counts the links than which their piece has
    none more frequent.  As one of two linked tokens ends with the other, an id has
    no more partners than its token has endings: the pairs are bounded by the
    vocabularies, not by the corpus.  The digest is of the groups as
    :func:`written`, and empty without tokens.
    """
    partners = len(Pieces(pieces).bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [ByteLevel(byte_level), Pieces(pieces)]
        names = pa.array([f"{i}{end}" for i in range(max(len(side.bytes) for side in sides)) for end in ",|;"], pa.large_string())
        for batch in small_batches(batches, ROWS):
            low = 0
            for found in align_texts(batch.column(1).to_pylist(), sides):
                sizes = [pa.array(np.diff(x.offsets.to_numpy()), pa.int64()) for x in found[:3]]
                digests = pa.array([sha256(g).hexdigest() if g else "" for g in written(found, names)], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(found[0])), *sizes, digests, *linked(found, partners)],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"])
                low += len(found[0])

    rows = save(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"), "links")
    with rows_at_once(docs.sparkSession, ROWS):
        counts = count_links(rows).toPandas().sort_values("link")
    best = counts.n == counts.groupby(counts.link % partners).n.transform("max")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(x.to_numpy() for x in (counts.link, counts.n, best)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in small_batches(batches, ROWS):
            (links, starts), times = flat(batch.column("links")), flat(batch.column("times"))[0].astype(np.int64)
            at = np.searchsorted(known, links)
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x[at] * times))[starts]), pa.int64()) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), *sums, batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return rows.mapInArrow(judge, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
