"""Near duplicates by SimHash fingerprints.

A fingerprint keeps, bit by bit, the majority over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Fingerprints
within the radius agree on at least two of ``radius + 2`` bit blocks; only those
that meet in such a bucket are compared.  The comparison is bit-sliced: one
machine word holds the same bit of 64 fingerprints, and carry-save counters
add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, row_key, save, stored, whole_groups

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Members of one bucket that are compared in one task; larger buckets are cut into tiles.
TILE = 8192
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    count = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for low in range(0, count, 1 << 15):
        high = min(count, low + (1 << 15))
        cuts = zip(starts[low:high], ends[min(shingle, len(words)) - 1 + low:])
        hashes = b"".join(map(xxhash.xxh64_digest, [joined[a:b - 1] for a, b in cuts], repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Row key, doc_id and ``print`` (as a signed long) of every row."""
    rows = docs.select(*row_key(), "doc_id", F.col("text").cast("binary").alias("text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(prints, pa.int64())],
                                             names=[*ROW_KEY, "doc_id", "print"])

    return rows.mapInArrow(add, rows.drop("text").withColumn("print", F.lit(0).cast("long")).schema)


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ends[i] whose fingerprints differ in at most ``radius`` bits.

    ``ends`` must not fall.  64 rows at a time are compared with all later rows
    of their buckets; a block is given up once every distance is above the radius.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((64, width * 64), dtype=np.uint8)
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    for low in range(0, n, 64):
        rows = np.arange(low, min(n, low + 64))
        if ends[rows[-1]] <= low + 1:
            continue
        words = slice(low // 64, -(-int(ends[rows[-1]]) // 64))
        columns = np.arange(words.start * 64, words.stop * 64)
        inside = (columns > rows[:, None]) & (columns < ends[rows][:, None])
        over = ~np.packbits(inside, axis=1, bitorder="little").view("<u8")
        # Counters start so that they overflow at the first difference beyond the radius.
        start = (1 << radius.bit_length()) - 1 - radius
        counters = [np.full_like(over, ONES if start >> b & 1 else 0) for b in range(radius.bit_length())]
        for k in range(64):
            carry = planes[k, words] ^ np.where(bits[k, rows], ONES, np.uint64(0))[:, None]
            for b, counter in enumerate(counters):
                counters[b], carry = counter ^ carry, counter & carry
            over |= carry
            if k % 8 == 7 and (over == ONES).all():
                break
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            yield rows[i], columns[j]


def merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; a group's label is its smallest index."""
    while (apart := labels[i] != labels[j]).any():
        i, j = i[apart], j[apart]
        above = np.arange(len(labels))
        np.minimum.at(above, np.maximum(labels[i], labels[j]), np.minimum(labels[i], labels[j]))
        while (above[above] != above).any():
            above = above[above]
        labels = above[labels]
    return labels


def bucket_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Every bucket gives a tree over each of its connected groups, not all pairs.
    Buckets of more than ``tile`` members are cut into tiles, and each pair of
    tiles is compared on its own.
    """
    blocks = radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in pair) for pair in combinations(range(blocks), 2)]
    keys = [F.struct(F.lit(k).alias("of"), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("part"))
            for k, m in enumerate(masks)]
    members = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.of", "key.part")
    full = members.groupBy("of", "part").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("print"), tiles).cast("int")
    met = members.join(full, ["of", "part"]).select("of", "part", "print", own.alias("own"), F.explode(
        F.sequence(F.lit(0), tiles - 1)).alias("other"))
    key = ["of", "part", "low", "high"]
    met = met.select("of", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, key):
            prints = rows["print"].to_numpy()
            keys = np.stack([rows[k].to_numpy() for k in key])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            sizes = np.diff(np.append(starts, len(prints)))
            labels = np.arange(len(prints))
            for i, j in near_pairs(prints.view(np.uint64), np.repeat(starts + sizes, sizes), radius):
                labels = merge(labels, i, j)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])],
                                             names=["a", "b"])

    return met.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The connected groups of ``links`` (a, b): one row (node, root) per node but the roots.

    Links are re-hung in rounds, from larger neighbours to the smallest
    neighbour and then from each node to its smallest, until every group is a star.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
                 .distinct(), "links")
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
                                              )).alias("e")).select("e.*")
        if ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.join(hung.groupBy("a").agg(F.min("b").alias("m")), "a")
        links = save(hung.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                   F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                     .select("l.a", "l.b").where("a > b").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Row key, doc_id, ``print`` and ``first`` (the group's first row) of every row.

    Rows belong together if a chain of fingerprints within ``radius`` bits
    connects them.  ``first`` holds the smallest doc_id (nulls last; then the
    file order) and its row key.  Texts without words share fingerprint 0.
    """
    prints = save(fingerprints(stored(docs), shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("first")
    nodes = save(prints.groupBy("print").agg(first), "prints")
    roots = components(bucket_links(nodes.select("print")))
    rooted = nodes.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root").join(groups, "root").drop("root"), "print")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates."""
    docs = stored(docs)
    later = near_duplicates(docs, shingle, radius).where(
        (F.col("first.__file") != F.col("__file")) | (F.col("first.__row") != F.col("__row")))
    return docs.select("*", *row_key()).join(later.select(*ROW_KEY), ROW_KEY, "left_anti").select(*docs.columns)
