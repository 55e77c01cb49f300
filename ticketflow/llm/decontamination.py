"""Removal of benchmark items from training text.

The words of all items form one generalised suffix automaton.  A document's
words are streamed through it; the automaton keeps the longest item passage
that ends at the current word, so a passage of ``window`` words is found
wherever it starts, in one pass and without comparing items one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import save

WINDOW = 10
#: Item words that one automaton holds; a worker needs about 1 KB for each.
BLOCK_WORDS = 100_000

LETTERS = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SPACED = bytes(b if b in LETTERS else 0x20 for b in range(256))
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").lower().translate(SPACED).split()


@dataclass
class Automaton:
    """Suffix automaton of many word sequences, with the items each passage occurs in."""

    window: int
    ids: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    size: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes | None]], window: int) -> "Automaton":
        made = cls(window)
        texts = [(name, [made.ids.setdefault(w, len(made.ids)) for w in normal_words(text)])
                 for name, text in items]
        for _, words in texts:
            last = 0
            for w in words:
                last = made._extend(last, w)
        made._mark(texts)
        return made

    def _state(self, step: dict[int, int], link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _suffix(self, p: int, w: int) -> int:
        """The state of exactly the longest passage of ``p`` followed by ``w``."""
        q = self.step[p][w]
        if self.size[q] == self.size[p] + 1:
            return q
        part = self._state(dict(self.step[q]), self.link[q], self.size[p] + 1)
        self.link[q] = part
        while p >= 0 and self.step[p].get(w) == q:
            self.step[p][w] = part
            p = self.link[p]
        return part

    def _extend(self, last: int, w: int) -> int:
        if w in self.step[last]:
            return self._suffix(last, w)
        new = self._state({}, 0, self.size[last] + 1)
        while last >= 0 and w not in self.step[last]:
            self.step[last][w] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._suffix(last, w)
        return new

    def _mark(self, texts: list[tuple[str | None, list[int]]]) -> None:
        """Note the items of each window, on the state that stands for its last ``window`` words."""
        order = sorted(range(len(self.size)), key=self.size.__getitem__)
        self.full = [0] * len(order)
        for s in order[1:]:
            above = self.link[s]
            self.full[s] = s if self.size[above] < self.window else self.full[above]
        self.items: dict[int, set[str]] = {}
        whole: dict[int, list[tuple[int, str | None]]] = {}
        self.shortest = self.window
        for name, words in texts:
            state = 0
            for n, w in enumerate(words, 1):
                state = self.step[state][w]
                if n >= self.window:
                    self.items.setdefault(self.full[state], set()).update([name] if name is not None else [])
            if 0 < len(words) < self.window:
                whole.setdefault(state, []).append((len(words), name))
                self.shortest = min(self.shortest, len(words))
        #: Items shorter than a window that end wherever a state's passage ends.
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        if whole:
            for s in order[1:]:
                if ends := whole.get(s, []) + self.short.get(self.link[s], []):
                    self.short[s] = ends

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and whose windows occur."""
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
        hit, items = np.zeros(len(words), dtype=bool), set()
        for start, end in edges.reshape(-1, 2):  # runs of words that items have
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, w in enumerate(ids[start:end].tolist(), int(start) + 1):
                while state and w not in self.step[state]:
                    state = self.link[state]
                    length = self.size[state]
                state = self.step[state].get(w, 0)
                length = length + 1 if state else 0
                if length >= self.window:
                    hit[at - self.window:at] = True
                    items |= self.items.get(self.full[state], set())
                for n, name in self.short.get(state, ()):
                    if n <= length:
                        hit[at - n:at] = True
                        items |= {name} - {None}
        return hit, items


def automata(items: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[Automaton]:
    """Automata over all items, each of about ``block_words`` words.

    ``items`` has ``item_id`` and ``text``; only one block at a time is on the driver.
    """
    texts = items.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    words = texts.select(F.coalesce(F.sum(F.octet_length("text") / 5), F.lit(0))).first()[0]
    blocks = int(words // block_words) + 1
    for k in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k)
        yield Automaton.of([(r.name, r.text and bytes(r.text)) for r in block.toLocalIterator()], window)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """Per document: ``keep`` columns, n_words, spans of overlapping words, ids of the items.

    ``spans`` are [start, end) word positions, merged and in order; ``items``
    are sorted as strings.  An item shorter than ``window`` counts as one
    window; items or documents without words overlap with nothing; items
    without an id mark words but are not listed.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    found = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("binary").alias("__text"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for k, automaton in enumerate(automata(items, window)):
        if k:  # one automaton at a time in each worker's memory
            found = save(found, "overlaps")
        shared = docs.sparkSession.sparkContext.broadcast(vars(automaton))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = Automaton(window)
            vars(automaton).update(shared.value)
            for batch in batches:
                n_words, spans, names = [], [], []
                for text, old, listed in zip(*[batch.column(c).to_pylist() for c in ("__text", "spans", "items")]):
                    words = normal_words(text)
                    hit, items_hit = automaton.scan(words)
                    for span in old:
                        hit[span["start"]:span["end"]] = True
                    n_words.append(len(words))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in runs(hit)])
                    names.append(sorted(items_hit.union(listed)))
                new = {"n_words": n_words, "spans": spans, "items": names}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name)
                     for f in batch.schema], schema=batch.schema)

        found = found.mapInArrow(scan, found.schema)
    return found.drop("__text")


def runs(hit: np.ndarray) -> np.ndarray:
    """[start, end) of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with ``items``.

    A document of which more than ``most`` of the words overlap is dropped;
    the others lose the overlapping words and keep everything around them.
    Clean documents, and those without words, stay as they are.
    """
    names = {f"__c{i}": F.col(c) for i, c in enumerate(docs.columns)}
    found = find_overlaps(docs, items, window, keep=names)
    text = f"__c{docs.columns.index('text')}"
    found = found.where(F.expr(f"aggregate(spans, 0L, (n, s) -> n + s.end - s.start) <= {most} * n_words"))

    kept = list(names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            spans = batch.column(batch.schema.get_field_index("spans"))
            if pa.compute.any(pa.compute.greater(pa.compute.list_value_length(spans), 0)).as_py():
                texts = [without(t, s) if s else t for t, s in zip(batch.column(at).to_pylist(), spans.to_pylist())]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.select(kept)

    schema = found.select(*names).schema
    return found.mapInArrow(cut, schema).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def without(text: str, spans: list[dict]) -> str:
    """``text`` less the given spans of its words."""
    raw = text.encode()
    words = [m.span() for m in WORD_BYTES.finditer(raw.lower())]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()
