"""Documents drawn so that the sample looks like a target text collection.

Every run of one or two words falls into a hashed bucket.  A bucket's gain is how
much likelier the target is to use it than the documents are; a document's weight
is the mean gain of its features.  Gumbel noise turns the weights into a draw
without replacement: the highest scores win.

The scores are ranked by a distributed radix sort.  Each pass deals the rows, in
the order of the pass before, into slices of equal length, counts one digit per
slice, and turns the running totals of those counts into every row's next place.
No pass needs more in one task than a slice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, row_key, save, small_batches, stored

#: Runs of letters, digits and anything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
PERCENT = 25
#: Bits of the sort key that one pass orders by.
DIGIT = 11
#: Rows that one task places.
SLICE = 500_000


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of every run of one or two of them."""
    words = WORD.findall((text or b"").lower())
    pairs = map(b" ".join, zip(words, words[1:]))
    hashes = np.fromiter(map(crc32, chain(words, pairs)), dtype=np.int64, count=max(0, 2 * len(words) - 1))
    return len(words), hashes % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])

    total = np.zeros(BUCKETS, dtype=np.int64)
    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        total[r.bucket] = r.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target uses each bucket, rounded down."""
    have, want = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * have / ((s + 1.0) * want)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Row key, doc_id, n_words, n_features and weight of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, n_features, weight = [], [], []
            for text in batch.column(3):
                n, own = feature_buckets(text.as_py())
                n_words.append(n)
                n_features.append(len(own))
                weight.append(int(gain[own].sum()) // max(1, len(own)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(x, pa.int64()) for x in (n_words, n_features, weight))],
                                             names=[*ROW_KEY, "doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(*row_key(), "doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, rows.drop("text").selectExpr(
        "*", "bigint(null) n_words", "bigint(null) n_features", "bigint(null) weight").schema)


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel value that a row's doc_id and the seed decide, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def radix_ranks(rows: DataFrame, keys: list[tuple[str, int]], first: Column, size: int = SLICE) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... in the order of ``keys``, the most telling key first.

    Each key is a column of whole numbers, read as unsigned, with the number of
    its low bits that differ between rows.  ``first`` spreads the rows evenly over
    the slices of the first pass; rows alike in all keys take any order.
    """
    digits = [F.shiftrightunsigned(name, low).bitwiseAND((1 << min(DIGIT, bits - low)) - 1)
              for name, bits in reversed(keys) for low in range(0, bits, DIGIT)] or [F.lit(0)]
    slices = max(1, -(-rows.count() // size))
    rows = rows.withColumns({"place": F.lit(0).cast("long"), "slice": F.pmod(first, F.lit(slices)).cast("long")})
    for digit in digits:
        dealt = save(rows.withColumn("digit", digit.cast("int")), "digits")
        counts = dealt.groupBy("digit", "slice").agg(F.count("*").alias("n"))
        before = Window.partitionBy("digit").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        lower = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # over one row a digit
        totals = dealt.groupBy("digit").agg(F.count("*").alias("n")).select(
            "digit", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("lower"))
        starts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(totals, "digit").select(
            "digit", "slice", (F.col("lower") + F.col("before")).alias("start"))
        inside = F.row_number().over(Window.partitionBy("slice", "digit").orderBy("place")) - 1
        rows = (dealt.withColumn("inside", inside).join(starts, ["slice", "digit"])
                .withColumn("place", F.col("start") + F.col("inside")).drop("digit", "inside", "start")
                .withColumn("slice", F.floor(F.col("place") / size)))
    return rows.withColumn("rank", F.col("place") + 1).drop("place", "slice")


def differing_bits(low: int | None, high: int | None) -> int:
    """How many low bits differ among numbers between the two."""
    return 0 if low is None else ((low ^ high) & 0xFFFFFFFFFFFFFFFF).bit_length()


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Row key, doc_id, n_features, weight, score and ``rank`` of every row.

    Of the rows with at least ``least_words`` words, ``percent`` percent are drawn;
    ``rank`` numbers them from the highest score on, ties by doc_id, and is null for
    all others.  A null text has no words; a text without words weighs 0.  Rows that
    repeat a doc_id get the same noise and are ranked side by side, null ids after
    all others of their score.  Without target texts, common words count against a
    document.  An empty table gives no rows; other columns are ignored.
    """
    docs = stored(docs)
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = save(weighted(docs, gain).withColumn("score", F.col("weight") + noise(seed)), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    top, least, low, high, nulls = able.agg(
        F.max("score"), F.min("score"), F.min("doc_id"), F.max("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
    # Flipping the sign bit puts negative ids first when they are read as unsigned.
    sign = F.lit(-(1 << 63))
    keys = able.select(*ROW_KEY, (F.lit(top) - F.col("score")).cast("long").alias("behind"), F.col("doc_id").isNull().cast("long").alias("unnamed"),
                       F.coalesce("doc_id", F.lit(low), F.lit(0)).bitwiseXOR(sign).alias("id"))
    ranked = radix_ranks(keys, [("behind", (top - least).bit_length() if top is not None else 0),
                                ("unnamed", 1 if nulls else 0), ("id", differing_bits(low, high))], F.xxhash64(*ROW_KEY))
    drawn = able.count() * percent // 100
    return scored.join(ranked.where(F.col("rank") <= drawn).select(*ROW_KEY, "rank"), ROW_KEY, "left").drop("n_words")
