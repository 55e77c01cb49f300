"""Near duplicates by shared word shingles, found with one-permutation MinHash.

Every shingle of a text is hashed once; its hash names one of ``BINS`` bins, and
each bin keeps its least value.  An empty bin borrows from others, tried in an
order that is the same for every text, so two texts agree in a bin about as
often as they share shingles.  Runs of bins are bucket keys.  In each bucket the
members are linked to one centre only, which bounds the candidates by the number
of members, and shared shingles are counted on the full sets.

A star can miss a link between two of its tips.  So where buckets still hold
several groups afterwards, their members come together once more, in blocks.
There, texts of different groups are compared by their bins, and those that may
be similar on their full sets; only links that join groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, row_key, save, small_batches, stored, whole_groups
from ticketflow.operators.groups import connected_groups

SHINGLE = 3
#: Percent of the shingles of either text that both must have.
SHARED = 85
BINS = 120
#: Bins in one bucket key: texts that share 85 % meet in no bucket once in a million times.
BAND = 5
#: Texts that share 85 % agree in fewer bins once in ten million times.
LEAST_EQUAL = 80
#: Members of one bucket that are compared in one task; larger buckets are cut into tiles.
TILE = 4096
#: Distinct words whose hashes a task keeps.
HELD_WORDS = 500_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, hashes: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct word shingles of a text as sorted hashes; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    own = np.array(list(map(hashes.__getitem__, words)), dtype=np.uint64)
    length = min(shingle, len(own))
    grams = np.full(len(own) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + own[k:len(own) - length + 1 + k]
    return np.unique(scramble(grams))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value in each bin of every set, as 16-bit codes; zeros for an empty set."""
    sizes = np.array([len(s) for s in sets])
    least = np.full(len(sets) * BINS, EMPTY)
    grams = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    np.minimum.at(least, owner * BINS + (grams % np.uint64(BINS)).astype(np.int64), grams // np.uint64(BINS))
    filled = least.reshape(len(sets), BINS)
    own = filled != EMPTY
    row, bin_ = np.nonzero(~own & (sizes > 0)[:, None])
    out, attempt = filled.copy(), 0
    while len(row):
        lender = (scramble((np.arange(BINS) + attempt * BINS + 1).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)[bin_]
        found = own[row, lender]
        out[row[found], bin_[found]] = filled[row[found], lender[found]]
        row, bin_, attempt = row[~found], bin_[~found], attempt + 1
    return np.where((sizes > 0)[:, None], scramble(out) & np.uint64(0xFFFF), 0).astype("<u2")


def summaries(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Row key, doc_id, n_shingles, ``node`` (alike for equal sets, null for empty ones) and ``bins`` of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sets = [shingle_set(t, hashes, shingle) for t in batch.column(3).to_pylist()]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                pa.array([s.tobytes() for s in signatures(sets)], pa.binary())],
                names=[*ROW_KEY, "doc_id", "n_shingles", "node", "bins"])
            if len(hashes) > HELD_WORDS:
                hashes.clear()

    rows = docs.select(*row_key(), "doc_id", F.col("text").cast("binary").alias("text"))
    out = rows.drop("text").selectExpr("*", "bigint(null) n_shingles", "bigint(null) node", "binary(null) bins").schema
    return rows.mapInArrow(add, out)


def full_sets(docs: DataFrame, rows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(node, grams): the sorted shingle hashes of the given rows (node and row key)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sets = [shingle_set(t, hashes, shingle).view(np.int64) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)])
            grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *sets])))
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], names=["node", "grams"])
            if len(hashes) > HELD_WORDS:
                hashes.clear()

    texts = docs.select(*row_key(), F.col("text").cast("binary").alias("text"))
    return texts.join(rows, ROW_KEY).select("node", "text").mapInArrow(read, "node long, grams array<long>")


def may_share(n: str, m: str, shared: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles are close enough in size."""
    return 100 * F.least(n, m) >= shared * F.greatest(n, m)


def confirmed(pairs: DataFrame, sets: DataFrame, shared: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``shared`` percent."""
    met = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("grams").alias("of_a")), "a")
           .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("of_b")), "b"))
    both = met.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("both"),
                      (F.size("of_a") + F.size("of_b")).alias("all"))
    return save(both.where(100 * F.col("both") >= shared * (F.col("all") - F.col("both"))).select("a", "b"), "links")


def buckets(nodes: DataFrame) -> DataFrame:
    """(key, node, n) for every bucket that a node falls into."""
    part = F.substring("bins", F.col("band") * 2 * BAND + 1, 2 * BAND)
    return (nodes.select("node", "n", "bins", F.explode(F.sequence(F.lit(0), F.lit(BINS // BAND - 1))).alias("band"))
            .select(F.xxhash64("band", part).alias("key"), "node", "n"))


def links_across(members: DataFrame, shared: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) between members of one family whose labels differ; enough of them to join all that belong together.

    ``members`` has family, node, label, bins and grams.  Large families are cut
    into tiles, and each pair of tiles is compared on its own.
    """
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    met = members.join(save(members.groupBy("family").count(), "sizes"), "family").select(
        *members.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    by = ["family", "low", "high"]
    met = met.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "node", "label", "bins", "grams")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, by):
            keys = np.stack([rows[k].to_numpy() for k in by])
            cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]]))
            links = [link for low, high in zip(cuts, cuts[1:]) for link in tile_links(rows.slice(low, high - low), shared)]
            a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, "a long, b long")


def tile_links(rows: pa.Table, shared: int) -> Iterator[tuple[int, int]]:
    """Links that join the groups of one pair of tiles (see :func:`links_across`)."""
    node, label, own = (rows[k].to_numpy() for k in ("node", "label", "own"))
    one_tile = rows["low"][0] == rows["high"][0]
    bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), dtype="<u2").reshape(-1, BINS)
    sets = rows["grams"].combine_chunks()  # sorted as unsigned numbers
    grams, offsets = sets.flatten().to_numpy().view(np.uint64), sets.offsets.to_numpy().astype(np.int64)
    offsets, n = offsets - offsets[0], np.diff(offsets)
    names, label = np.unique(label, return_inverse=True)
    # Every pair across groups has a member outside the largest one.  That group may grow or take
    # another's label on the way, but its members stay those that no turn of their own compares.
    largest = label == np.bincount(label).argmax()
    for i in np.flatnonzero(~largest):
        apart = (label != label[i]) & (largest | (node > node[i])) & (100 * np.minimum(n, n[i]) >= shared * np.maximum(n, n[i]))
        if not one_tile:
            apart &= own != own[i]
        j = np.flatnonzero(apart)
        j = j[(bins[j] == bins[i]).sum(axis=1) >= LEAST_EQUAL]
        if not len(j):
            continue
        mine = grams[offsets[i]:offsets[i + 1]]
        theirs = grams[np.repeat(offsets[j] - np.append(0, np.cumsum(n[j])[:-1]), n[j]) + np.arange(n[j].sum())]
        held = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        both = np.add.reduceat(held, np.append(0, np.cumsum(n[j])[:-1]), dtype=np.int64)
        for k in j[100 * both >= shared * (n[i] + n[j] - both)]:
            if label[k] != label[i]:
                yield node[i], node[k]
                label[label == label[i]] = label[k]


def labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``label`` of each node's group, its own name if it has none."""
    return (rows.join(groups.select("node", F.col("root").alias("label")), "node", "left")
            .withColumn("label", F.coalesce("label", "node")))


def mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups."""
    keys = members.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    return members.join(save(keys.where("least != most").select("key"), "buckets"), "key")


def group_links(docs: DataFrame, nodes: DataFrame, shingle: int, shared: int) -> DataFrame:
    """(node, root) of all nodes that are linked with another."""
    members = save(buckets(nodes), "members")
    centres = save(members.groupBy("key").agg(F.min(F.struct("node", "n")).alias("centre"), F.count("*").alias("count"))
                   .where("count > 1").select("key", F.col("centre.node").alias("a"), F.col("centre.n").alias("m")), "centres")
    met = save(members.join(centres, "key"), "members")
    stars = save(met.where((F.col("node") != F.col("a")) & may_share("n", "m", shared))
                 .select("a", F.col("node").alias("b")).distinct(), "stars")
    rows = nodes.join(met.select("node").distinct(), "node", "left_semi").select(
        "node", *[F.col(f"first.{k}").alias(k) for k in ROW_KEY])
    sets = save(full_sets(docs, rows, shingle), "sets")
    links = confirmed(stars, sets, shared)

    left = save(mixed(labelled(met.select("key", "node"), connected_groups(links))), "members")
    # Shingles that no other member has can't be shared: too many of them rule a text out.
    inside = sets.join(left.select("node").distinct(), "node", "left_semi")
    alone = (inside.select("node", F.explode("grams").alias("gram")).groupBy("gram")
             .agg(F.count("*").alias("count"), F.min("node").alias("node")).where("count = 1")
             .groupBy("node").agg(F.count("*").alias("alone")))
    able = (nodes.join(left.select("node").distinct(), "node", "left_semi").join(alone, "node", "left")
            .where(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= shared * F.col("n")).select("node", "bins"))
    able = save(able, "able")
    left = save(mixed(left.join(able.select("node"), "node", "left_semi")), "members")
    near = left.join(left.groupBy("key").agg(F.min("node").alias("a")), "key").select("a", F.col("node").alias("b"))
    family = connected_groups(near).select("node", F.col("root").alias("family"))
    rest = save(family.join(left.select("node", "label").distinct(), "node").join(able, "node").join(sets, "node"), "members")
    return connected_groups(links.unionByName(links_across(rest, shared)))


def similar_texts(docs: DataFrame, shingle: int = SHINGLE, shared: int = SHARED) -> DataFrame:
    """Row key, doc_id, ``n_shingles`` and ``first`` (the group's first row) of every row.

    Two texts are linked if their distinct shingles of lower-cased words share at
    least ``shared`` percent of all that either has; links chain.  ``first``
    holds the smallest doc_id (nulls last; then the file order) and its row key.
    A null text, or one without words, has no shingles and is linked with
    nothing.  Other columns are ignored, and an empty table gives no rows.
    """
    docs = stored(docs)
    rows = save(summaries(docs, shingle), "summaries")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    nodes = save(rows.where("node is not null").groupBy("node").agg(
        F.min(first).alias("first"), F.max("n_shingles").alias("n"), F.first("bins").alias("bins")), "nodes")
    rooted = labelled(nodes.select("node", "first"), group_links(docs, nodes, shingle, shared))
    firsts = save(rooted.groupBy("label").agg(F.min("first").alias("least")), "firsts")
    known = save(rooted.join(firsts, "label").select("node", "least"), "groups")
    return rows.join(known, "node", "left").select(*ROW_KEY, "doc_id", "n_shingles", F.coalesce("least", first).alias("first"))
