"""Removal of long passages that occur more than once in a corpus.

Suffixes are sorted only at anchors: positions chosen by the text itself, so
that equal passages have equal anchors, and every passage of ``length`` bytes
has one.  Spark sorts the suffixes of each anchor on disk where memory is
short.  The order of the suffixes one byte to the left is then induced from it,
byte by byte, and with it the common prefixes of neighbours, which tell whether
a passage that starts there occurs elsewhere.

A passage may stand in a third of all documents.  Places with the same bytes
around them are therefore settled where they first meet, before the shuffle, and
one of them goes on to meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, row_key, save, stored, whole_groups

LENGTH = 200
CHUNK = 1 << 21
#: Places that a task compares with each other before it passes them on, about 500 bytes each.
HELD_PLACES = 100_000
PLACE = np.uint64((1 << 24) - 1)
FACTOR = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Position, hash, first and last window start of each anchor.

    Of the half-length strings in every window of ``length`` bytes, the one of
    least hash (the leftmost of equals) is its anchor.
    """
    size = length // 2
    span = length - size + 1
    found = []
    for low in range(0, len(text) - length + 1, CHUNK):
        raw = np.frombuffer(text, dtype=np.uint8, offset=low, count=min(CHUNK + length - 1, len(text) - low))
        up, down = powers(FACTOR, len(raw)), powers(pow(FACTOR, -1, 1 << 64), len(raw))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[raw] * up, dtype=np.uint64)])
        hashes = (sums[size:] - sums[:-size]) * down[:len(raw) - size + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        ranked = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(raw) - length + 1
        least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        at = (least[first] & PLACE).astype(np.int64)
        found.append((at + low, hashes[at].view(np.int64), first + low, np.append(first[1:], windows) - 1 + low))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 4


def common_prefix(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the row before it."""
    other = rows[1:] != rows[:-1]
    same = np.where(other.any(axis=1), other.argmax(axis=1), rows.shape[1])
    return np.append(0, np.minimum(same, np.minimum(sizes[1:], sizes[:-1])))


def induce(groups: np.ndarray, before: np.ndarray, n_before: np.ndarray, after: np.ndarray, n_after: np.ndarray,
           need: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the fewest and the most bytes before the anchor at which a repeated window starts.

    Rows are sorted by group and by the bytes after the anchor; ``before`` runs
    leftwards.  A window that starts ``k`` bytes before the anchor needs
    ``need - k`` bytes after it.  Rows without a window get (need + 1, -1).
    """
    fewest, most = np.full(len(groups), need + 1), np.full(len(groups), -1)
    rows, common = np.arange(len(groups)), common_prefix(after, n_after)
    for k in range(need + 1):
        if k:
            long = n_before[rows] >= k
            byte = np.where(long, before[rows, k - 1], 0).astype(np.int64)
            key = np.where(long, groups * 256 + byte, -1 - np.arange(len(rows)))
            if (key[1:] != key[:-1]).any():
                order = np.argsort(key, kind="stable")
                # Common prefix of new neighbours: the least between them in the old order.
                low, high = order[:-1] + 1, order[1:] + 1
                together = key[order[1:]] == key[order[:-1]]
                cuts = np.stack([np.where(together, low, 0), np.where(together, high, 1)], axis=1).ravel()
                if len(cuts):
                    common = np.append(0, np.minimum.reduceat(np.append(common, 0), cuts)[::2])
                rows, key = rows[order], key[order]
            groups = np.append(0, np.cumsum(key[1:] != key[:-1])) if len(key) else key
        joined = np.concatenate([[False], groups[1:] == groups[:-1], [False]])
        shared = np.where(joined[:-1], common, -1)
        shared = np.maximum(shared, np.append(shared[1:], -1))
        hit = rows[shared >= need - k]
        fewest[hit] = np.minimum(fewest[hit], k)
        most[hit] = k
        stay = joined[:-1] | joined[1:]
        if not stay.all():  # what has no partner now has none further left
            rows, groups, common = rows[stay], groups[stay], common[stay]
        if not len(rows):
            break
    return fewest, most


def matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, padded with zeros, and their lengths."""
    values = column.to_pylist()
    joined = b"".join(v.ljust(width, b"\0") for v in values)
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, width), np.fromiter(map(len, values), dtype=np.int64, count=len(values))


def copies(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value occurs, and whether it is equal to an earlier one."""
    _, first, row, seen = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(values), dtype=bool)
    later[first] = False
    return seen[row], later


def own_key(*place: np.ndarray) -> np.ndarray:
    """A number for each place (file, row, position) that no other place shares."""
    key = np.zeros(len(place[0]), dtype=np.uint64)
    for part in place:
        key = (key ^ part.astype(np.uint64)) * np.uint64(FACTOR)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def larger_batches(batches: Iterator[pa.RecordBatch], rows: int = HELD_PLACES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Row key and ``spans`` (start, end) of bytes in a string of ``length`` bytes that occurs elsewhere.

    Spans may overlap.  ``docs`` must be a :func:`stored` table; rows without
    such strings are left out.
    """
    size = length // 2
    need = length - size
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t, length) for t in batch.column(2).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            file, row = (batch.column(k).take(row).to_numpy() for k in (0, 1))
            at, hashes, first, last = (np.concatenate(c) for c in zip(*found))
            seen, later = copies(hashes)
            key = np.where(later, own_key(file, row, at), hashes)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (file, row, at, hashes, at - first, last - at, key, seen))],
                                             names=[*ROW_KEY, "at", "hash", "left", "right", "key", "seen"])

    places = docs.where(F.octet_length("text") >= length).select(*row_key(), text).mapInArrow(
        find, "__file long, __row long, at long, hash long, left long, right long, key long, seen long")
    places = places.withColumn("seen", F.sum("seen").over(Window.partitionBy("key"))).where("seen > 1")
    # Sorted, so that a task that runs again settles the same places.
    places = places.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list(F.struct("at", "hash", "left", "right"))).alias("places"))
    # The bytes around each anchor that its own windows need.
    around = docs.select(*row_key(), text).join(places, ROW_KEY).select(*ROW_KEY, "text", F.explode("places").alias("p")).select(
        *ROW_KEY, "p.at", "p.hash", F.expr("substring(text, int(p.at - p.left) + 1, int(p.left))").alias("before"),
        F.expr(f"substring(text, int(p.at) + {size + 1}, int(p.right) + {need})").alias("after"))

    columns = [*ROW_KEY, "key", "at", "before", "after", "end"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal places as finished spans (at, end), and the first of them with its bytes."""
        for batch in larger_batches(batches):
            file, row, at, hashes = (batch.column(k).to_numpy() for k in range(4))
            before, after = batch.column(4), batch.column(5)
            numbers: dict[tuple, int] = {}
            seen, later = copies(np.array([numbers.setdefault(around, len(numbers)) for around in zip(
                hashes.tolist(), before.to_pylist(), after.to_pylist())], dtype=np.int64))
            open_, done = np.flatnonzero(~later), np.flatnonzero(seen > 1)
            yield pa.RecordBatch.from_arrays([*(pa.array(c[open_]) for c in (file, row, hashes, at)), before.take(pa.array(open_)),
                                              after.take(pa.array(open_)), pa.nulls(len(open_), pa.int64())], names=columns)
            start = at - pa.compute.binary_length(before).to_numpy()
            end = at + pa.compute.binary_length(after).to_numpy() + size
            none = pa.nulls(len(done), pa.binary())
            yield pa.RecordBatch.from_arrays([*(pa.array(c[done]) for c in (file, row, own_key(file, row, at), start)), none, none,
                                              pa.array(end[done])], names=columns)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["key"]):
            done = rows["end"].is_valid()
            yield from rows.filter(done).select([*ROW_KEY, "at", "end"]).rename_columns([*ROW_KEY, "start", "end"]).to_batches()
            rows = rows.filter(pa.compute.invert(done))
            if not rows.num_rows:
                continue
            hashes, at = rows["key"].to_numpy(), rows["at"].to_numpy()
            before, n_before = matrix(pa.chunked_array([pa.array([b[::-1] for b in rows["before"].to_pylist()], pa.binary())]), need)
            after, n_after = matrix(rows["after"], need)
            groups = np.append(0, np.cumsum(hashes[1:] != hashes[:-1]))
            fewest, most = induce(groups, before, n_before, after, n_after, need)
            hit = pa.array(np.flatnonzero(most >= 0))
            found = pa.table({"__file": rows["__file"].take(hit), "__row": rows["__row"].take(hit),
                              "start": (at - most)[hit], "end": (at - fewest + length)[hit]})
            yield from found.to_batches()

    met = around.mapInArrow(settle, "__file long, __row long, key long, at long, before binary, after binary, end long")
    spans = met.repartition("key").sortWithinPartitions("key", "after").mapInArrow(
        match, "__file long, __row long, start long, end long")
    return spans.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep: dict[str, Column] | None = None) -> DataFrame:
    """``keep`` columns (doc_id), n_bytes, n_removed, n_spans and ``kept`` (the remaining bytes) of every row.

    Every byte in a string of ``length`` bytes that also starts anywhere else
    in the corpus is removed, all occurrences alike.  Cuts may fall inside a
    character, so ``kept`` is binary.  A null text is an empty one.
    """
    docs = stored(docs)
    keep = keep or {"doc_id": F.col("doc_id")}
    spans = save(repeated_spans(docs, length), "spans")
    rows = docs.select(*[c.alias(f"__k{i}") for i, c in enumerate(keep.values())], *row_key(),
                       F.coalesce("text", F.lit("")).cast("binary").alias("__text"))
    rows = rows.join(spans, ROW_KEY, "left").drop(*ROW_KEY)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, found in zip(*[batch.column(k).to_pylist() for k in (-2, -1)]):
                gone = merged(found)
                edges = [0, *[x for span in gone for x in span], len(text)]
                sizes.append(len(text))
                removed.append(sum(b - a for a, b in gone))
                runs.append(len(gone))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *[pa.array(c, pa.int64()) for c in (sizes, removed, runs)],
                                              pa.array(kept, pa.binary())],
                                             names=[*batch.schema.names[:-2], "n_bytes", "n_removed", "n_spans", "kept"])

    zero = F.lit(0).cast("long")
    schema = rows.drop("__text", "spans").withColumns({"n_bytes": zero, "n_removed": zero, "n_spans": zero, "kept": F.lit(b"")}).schema
    return rows.mapInArrow(cut, schema).withColumnsRenamed({f"__k{i}": name for i, name in enumerate(keep)})
