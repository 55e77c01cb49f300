"""Text quality scores learned from labelled documents.

Random Fourier features turn document statistics into a finite stand-in for a
Gaussian kernel; ridge regression on them needs only sums over rows, which
each partition adds up for itself.  Isotonic regression on rows left out of
the fit turns the raw score into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import save

FEATURES = 256
#: Labelled rows to learn from at most, drawn by hash when there are more.
MOST_LABELS = 200_000
RIDGE = 1e-3
FIT_PARTS = 16
STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "repeated_pairs",
              "repeated_lines", "upper", "digits", "symbols", "stops", "other_marks", "non_ascii", "log_line_words")

_CLASS = np.full(256, 7, dtype=np.int64)  # everything else: white space and control characters
for _k, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=+@^~_{}[]\\/", b".,;:",
                             b"!?\"'()-`", bytes(range(0x80, 0x100)), b"abcdefghijklmnopqrstuvwxyz"]):
    _CLASS[list(_chars)] = _k


def statistics(text: bytes | None) -> list[float]:
    """The :data:`STATISTICS` of one text; all zero if it has no words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper, digits, symbols, stops, marks, high, lower, _ = np.bincount(
        _CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=8).tolist()
    size = upper + digits + symbols + stops + marks + high + lower
    return [np.log1p(n), min(size / n, 50.0), len(counts) / n, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, 1 - pairs / max(1, n - 1),
            1 - len(set(lines)) / len(lines), upper / size, digits / size, symbols / size, stops / size,
            marks / size, high / size, np.log1p(n / len(lines))]


def document_statistics(docs: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns and ``stats`` (array of double) of every row."""
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("binary").alias("stats"))
    schema = rows.drop("stats").withColumn("stats", F.array(F.lit(0.0))).schema
    names = [*keep, "stats"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t) for t in batch.column(len(names) - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(stats, pa.list_(pa.float64()))], names=names)

    return rows.mapInArrow(add, schema)


@dataclass
class Model:
    """Scores statistic vectors; ``knots`` and ``levels`` map raw scores to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def expand(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -6, 6)
        z = np.cos(x @ self.turn + self.shift) * np.sqrt(2 / self.turn.shape[1])
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.expand(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def isotonic(values: np.ndarray, wins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising levels for rising ``values`` (pool adjacent violators), as points to interpolate."""
    pools: list[list[float]] = []
    for value, won, n in zip(values, wins, rows):
        pools.append([won, n, value * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    won, n, at = np.array(pools).T
    return at / n, won / n


def stack(batch: pa.RecordBatch, name: str = "stats") -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index(name)).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def fit(rows: DataFrame, seed: int = 0, features: int = FEATURES) -> Model | None:
    """Learn from ``rows`` (stats, label from 0 to 1); None without any row.

    Four fifths of the rows fit the ridge weights, the others calibrate.
    """
    width = len(STATISTICS)
    rows = save(rows.select("stats", F.col("label").cast("double").alias("label"),
                            (F.pmod(F.xxhash64("stats"), F.lit(5)) == 0).alias("calibrates")), "labelled")
    moments = rows.select(F.count("*"), *[f(F.col("stats")[k]) for f in (F.avg, F.stddev_pop) for k in range(width)]).first()
    if not moments[0]:
        return None
    draw = np.random.default_rng(seed)
    model = Model(np.array(moments[1:width + 1]), np.maximum(moments[width + 1:], 1e-6),
                  draw.normal(size=(width, features)) / np.sqrt(width), draw.uniform(0, 2 * np.pi, features),
                  np.zeros(features + 1), np.array([0.0]), np.array([0.5]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.expand(stack(batch))
            total += z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = (rows.where("not calibrates").select("stats", "label").repartition(FIT_PARTS)
            .mapInArrow(add_up, "sums binary").collect())
    total = sum(np.frombuffer(r.sums).reshape(features + 1, features + 2) for r in sums)
    penalty = RIDGE * max(1.0, total[-1, features]) * np.eye(features + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(np.round(model.raw(stack(batch)) * 500), -1000, 1500) / 500
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["raw", "label"])

    levels = (rows.where("calibrates").select("stats", "label").mapInArrow(bins, "raw double, label double")
              .groupBy("raw").agg(F.sum("label").alias("won"), F.count("*").alias("n")).orderBy("raw").collect())
    if levels:
        # Half a row of either label at the ends keeps scores off 0 and 1.
        ends = [(levels[0].raw - 0.1, 0.0, 0.5), *map(tuple, levels), (levels[-1].raw + 0.1, 0.5, 0.5)]
        model.knots, model.levels = isotonic(*np.array(ends).T)
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def labelled(stats: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """The rows of ``stats`` whose doc_id has a label (the mean of repeated ones), ``most`` at most."""
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    return stats.join(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "doc_id")


def score_documents(docs: DataFrame, labels: DataFrame, learns: Column, keep: dict[str, Column] | None = None,
                    seed: int = 0) -> DataFrame:
    """doc_id, ``keep`` columns and ``score`` (0 to 1) of every row of ``docs``.

    ``labels`` has doc_id and label (1: good); only rows for which ``learns``
    holds teach the model, and only the text is scored.  Null and empty texts
    have statistics of zero and are scored like any other.  Without labels
    every score is 0.5.
    """
    stats = save(document_statistics(docs, {"doc_id": F.col("doc_id"), **(keep or {})}), "statistics")
    model = fit(labelled(stats.where(learns), labels), seed)
    if model is None:
        return stats.drop("stats").withColumn("score", F.lit(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(stack(batch)))],
                                             names=[*batch.schema.names[:-1], "score"])

    return stats.mapInArrow(score, stats.drop("stats").withColumn("score", F.lit(0.0)).schema)
