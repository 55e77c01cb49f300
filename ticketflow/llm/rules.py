"""Quality rules that fit each language and source.

Two fixed rules reject short and repetitive texts.  For the rest, every language
and source has its own normal range: the minimum-covariance-determinant
estimate, found by keeping the half of the rows nearest to the current centre
and estimating again until nothing moves.  Medians are the first centre, so that
bad texts cannot pass for normal while they are a minority.  Rows too far out are
rejected.  Each step only adds up sums per group, so a group of any size is
spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import save

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
#: Squared distance beyond which a text is an outlier.
CUTOFF = 50.0
CORE = 0.5
#: With five dimensions, the nearest half of normal rows understates the covariance by this factor.
CORE_SCALE = 1.91
#: A normal range is stable once its centre (in standard deviations) and its spreads (as ratios) move no further.
STABLE = 0.02
#: Steps that end the search where ranges still swing between rows at the edge of the core.
MOST_STEPS = 30
#: Points at which each value's distribution is read for the first range.
GRID = 40
#: Each group also counts so many rows of the whole corpus, so that small groups have a spread.
SHARED_ROWS = 25.0
#: Differences this small (standard deviation) are never unusual.
LEAST_SPREAD = np.array([0.5, 0.3, 0.03, 0.15, 0.15])
DIMS = range(5)
GROUP = ["lang", "source"]


def count(text: bytes | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text."""
    words = (text or b"").split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), len(b"".join(words).decode()), _symbols(text), len(lines) - len(set(lines)), repeated


def _symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def vector() -> list[Column]:
    """The counts as values of similar spread, whatever the length of the text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log1p("n_words"), F.col("word_chars") / words, F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def text_counts(docs: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns and :data:`COUNTS` of every row."""
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("binary").alias("__text"))
    schema = rows.drop("__text").withColumns({c: F.lit(0).cast("long") for c in COUNTS}).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c, pa.int64()) for c in zip(*found)]],
                                             names=schema.names)

    return rows.mapInArrow(add, schema)


def first_ranges(core: DataFrame, group: list[Column]) -> DataFrame:
    """Medians and median deviations of each group, in the form of :func:`normal_ranges`."""
    points = core.groupBy(*group).agg(*[
        F.percentile_approx(f"x{i}", [k / GRID for k in range(GRID + 1)], 1000).alias(f"q{i}") for i in DIMS])
    median = [F.col(f"q{i}")[GRID // 2] for i in DIMS]
    off = [F.sort_array(F.transform(f"q{i}", lambda q, m=median[i]: F.abs(q - m)))[GRID // 2] for i in DIMS]
    inverse = [1 / (F.pow(1.4826 * off[i], 2) + float(LEAST_SPREAD[i] ** 2)) if i == j else F.lit(0.0) for i in DIMS for j in DIMS]
    return points.select("g0", "g1", F.array(*median).alias("centre"), F.array(*inverse).alias("inverse"))


def moved(ranges: DataFrame, before: DataFrame) -> bool:
    """Whether any group's normal range differs from the one before by more than :data:`STABLE`."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    same = F.col("g0").eqNullSafe(F.col("old_g0")) & F.col("g1").eqNullSafe(F.col("old_g1"))
    far = F.lit(False)
    for i in DIMS:
        now, was = F.col("inverse")[i * len(DIMS) + i], F.col("old_inverse")[i * len(DIMS) + i]
        far = (far | (F.abs(F.col("centre")[i] - F.col("old_centre")[i]) * F.sqrt(now) > STABLE)
               | (F.abs(F.log(now / was)) > 2 * STABLE))
    return not ranges.join(old, same).where(far).isEmpty()


def normal_ranges(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse covariance of each group from its sums: group columns, centre, inverse."""
    pairs = [(i, j) for i in DIMS for j in DIMS if i <= j]
    total = moments.agg(F.sum("n"), *[F.sum(f"s{i}") for i in DIMS], *[F.sum(f"s{i}{j}") for i, j in pairs]).first()
    shared = np.array([x or 0.0 for x in total]) * SHARED_ROWS / max(1.0, total[0] or 0.0)
    names = ["n", *[f"s{i}" for i in DIMS], *[f"s{i}{j}" for i, j in pairs]]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in names], axis=1) + shared
            sums /= sums[:, :1]
            centre, second = sums[:, 1:1 + len(DIMS)], np.empty((len(sums), len(DIMS), len(DIMS)))
            for k, (i, j) in enumerate(pairs, 1 + len(DIMS)):
                second[:, i, j] = second[:, j, i] = sums[:, k]
            spread = scale * (second - centre[:, :, None] * centre[:, None, :]) + np.diag(LEAST_SPREAD ** 2)
            inverse = np.linalg.inv(spread).reshape(len(sums), -1)
            yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(c)) for c in ("g0", "g1")],
                                              pa.array(list(centre)), pa.array(list(inverse))], names=["g0", "g1", "centre", "inverse"])

    return moments.mapInArrow(solve, "g0 string, g1 string, centre array<double>, inverse array<double>")


def distances(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row in its group."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in DIMS]
    far = sum((off[i] * off[j] * F.col("inverse")[i * len(DIMS) + j] for i in DIMS for j in DIMS), F.lit(0.0))
    same = F.col(GROUP[0]).eqNullSafe(F.col("g0")) & F.col(GROUP[1]).eqNullSafe(F.col("g1"))
    return rows.join(ranges, same).withColumn("distance", far).drop("g0", "g1", "centre", "inverse")


def judge(docs: DataFrame, keep: dict[str, Column] | None = None, cutoff: float = CUTOFF) -> DataFrame:
    """``keep`` columns (doc_id), :data:`COUNTS`, base_failed, distance and kept for every row.

    Texts that fail a fixed rule do not shape the normal ranges.  Null texts
    have no words and fail; null languages and sources form groups of their own.
    """
    keep = keep or {"doc_id": F.col("doc_id")}
    names = {f"__k{i}": c for i, c in enumerate(keep.values())}
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = text_counts(docs, names | {c: F.col(c).cast("string") for c in GROUP})
    rows = save(rows.select("*", failed.alias("base_failed"), *[x.alias(f"x{i}") for i, x in enumerate(vector())]), "counts")
    core = rows.where("not base_failed").select(*GROUP, *[f"x{i}" for i in DIMS])
    sums = [F.count("*").cast("double").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in DIMS],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in DIMS for j in DIMS if i <= j]]
    group = [F.col(c).alias(f"g{i}") for i, c in enumerate(GROUP)]
    ranges = save(first_ranges(core, group), "ranges")
    for _ in range(MOST_STEPS):
        near = distances(core, ranges)
        edge = near.groupBy(*group).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        same = F.col(GROUP[0]).eqNullSafe(F.col("g0")) & F.col(GROUP[1]).eqNullSafe(F.col("g1"))
        inner = near.join(edge, same).where("distance <= edge").drop("g0", "g1")
        before, ranges = ranges, save(normal_ranges(save(inner.groupBy(*group).agg(*sums), "moments"), CORE_SCALE), "ranges")
        if not moved(ranges, before):
            break
    least = F.array(*[F.lit(0.0) for _ in DIMS])
    groups = rows.select(*group).distinct()
    same = F.col("g0").eqNullSafe(F.col("h0")) & F.col("g1").eqNullSafe(F.col("h1"))
    ranges = groups.join(ranges.withColumnsRenamed({"g0": "h0", "g1": "h1"}), same, "left").select(
        "g0", "g1", F.coalesce("centre", least).alias("centre"), F.coalesce("inverse", F.array_repeat(F.lit(0.0), len(DIMS) ** 2)).alias("inverse"))
    judged = distances(rows, ranges)
    return judged.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))
