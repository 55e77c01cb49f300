"""Language identification by compressed length.

For each language, a context tree over bytes holds how often each byte
followed the last three, two, one and no bytes.  Prediction by partial matching
codes a byte from the longest context seen and escapes to the next shorter one;
the language whose frozen tree codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
#: Letters, white space, digits and other ASCII have symbols 0 to 28, the other
#: bytes share 29 to 39.  Bytes of one symbol cost the same extra bits in every
#: language.  A tree takes 4 * SYMBOLS ** (ORDER + 1) bytes, 10 MB per language.
SYMBOLS = 40
NO_LANGUAGE = "und"
CHUNK = 1 << 20

SYMBOL = np.full(256, 28, dtype=np.int32)
SYMBOL[ord("a"):ord("z") + 1] = SYMBOL[ord("A"):ord("Z") + 1] = np.arange(26)
SYMBOL[[0x20, *range(0x09, 0x0E)]] = 26
SYMBOL[ord("0"):ord("9") + 1] = 27
SYMBOL[0x80:] = 29 + np.arange(128) % 11


def contexts(text: bytes) -> Iterator[np.ndarray]:
    """Each byte with the three before it, as one number, in chunks."""
    padded = b" " * ORDER + text
    for low in range(0, len(text), CHUNK):
        s = SYMBOL[np.frombuffer(padded, dtype=np.uint8, count=min(CHUNK, len(text) - low) + ORDER, offset=low)]
        code = s[:-ORDER]
        for k in range(1, ORDER + 1):
            code = code * SYMBOLS + s[k:len(s) - ORDER + k]
        yield code


def has_letter(text: bytes) -> bool:
    seen = np.bincount(SYMBOL[np.frombuffer(text, dtype=np.uint8)], minlength=SYMBOLS)
    return bool(seen[:26].any() or seen[29:].any() and any(map(str.isalpha, text.decode())))


def count_contexts(docs: DataFrame) -> DataFrame:
    """How often each context with its byte occurs in each language: lang, code, n."""
    size = SYMBOLS ** (ORDER + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns]):
                total = seen.setdefault(lang, np.zeros(size, dtype=np.int64))
                for code in contexts(text):
                    if len(code) > size // 64:
                        total += np.bincount(code, minlength=size)
                    else:
                        np.add.at(total, code, 1)
        for lang, total in seen.items():
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(total[code])],
                                             names=["lang", "code", "n"])

    texts = docs.where("lang is not null and text != ''").select("lang", F.col("text").cast("binary"))
    return texts.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each context and byte, from counts of the same shape (SYMBOLS,) * (ORDER + 1).

    A context with ``t`` bytes seen, ``d`` of them distinct, escapes with
    probability d / (t + d).
    """
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        distinct = np.count_nonzero(seen, axis=-1)[..., None]
        total = seen.sum(axis=-1)[..., None]
        chance = np.where(total > 0, (seen + distinct * chance) / np.maximum(total + distinct, 1), chance)
    return -np.log2(chance).astype(np.float32)


def identify(docs: DataFrame, learns: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns (doc_id), lang_pred and score (0 to 1) of every row.

    Rows for which ``learns`` holds and that have text and ``lang`` teach the
    trees; only the text is judged.  A text that is null or has no letter, or
    any text when nothing could be learned, is ``und`` with score 0.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    counts: dict[str, np.ndarray] = {}
    for row in count_contexts(docs.where(learns)).groupBy("lang").agg(
            F.collect_list("code").alias("code"), F.collect_list("n").alias("n")).toLocalIterator():
        tree = counts[row.lang] = np.zeros(SYMBOLS ** (ORDER + 1), dtype=np.float32)
        tree[row.code] = row.n
    langs = sorted(counts)
    bits = [code_lengths(counts.pop(lang).reshape((SYMBOLS,) * (ORDER + 1))).ravel() for lang in langs]
    trees = docs.sparkSession.sparkContext.broadcast(np.stack(bits, axis=1) if bits else np.zeros((1, 0)))
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("binary").alias("__text"))
    schema = rows.drop("__text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def judge(text: bytes | None) -> tuple[str, float]:
        if not text or not langs or not has_letter(text):
            return NO_LANGUAGE, 0.0
        total = sum(trees.value[code].sum(axis=0, dtype=np.float64) for code in contexts(text))
        best = int(total.argmin())
        return langs[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=schema.names)

    return rows.mapInArrow(add, schema)
