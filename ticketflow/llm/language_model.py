"""Log-probabilities of texts under a language model of the corpus itself.

A word's probability is that of its class, times that of the word within its
class, both given the words before it.  Either factor is a maximum-entropy
model over hashed features: the word before, the two words before, skips to the
second and third word before, and pairs of classes.  Classes are learned: words
found between the same neighbours share one.

So that no sum over all words is needed, a choice among many is a series of
choices between two halves of about equal counts.  Weights start at the counted
model and take a Newton step that adds up the whole corpus.

Word counts grow with the corpus.  The most frequent words, a fixed number,
are known to every task; the others are one word to the features, and their
counts are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import save, small_batches

#: Words whose counts every task holds.
COMMON_WORDS = 200_000
#: Distinct words a task keeps before it passes their counts on.
HELD_WORDS = 500_000
#: Classes are 2 ** CLASS_LEVELS, learned for so many of the most frequent words; the others share one more.
CLASS_LEVELS, CLASSED_WORDS = 6, 32_768
#: Neighbours told apart, on either side, when classes are learned.
NEIGHBOURS = 32
#: Fewest tasks that add up the corpus, and parts in which their sums are merged.
TASKS, PARTS = 12, 16
#: Features of the choice of a word within its class, the first of those of the choice of a class.
WORD_FEATURES = 3
#: How far the features of a choice say the same, and the variance that a weight must outweigh.
SHARED, PRIOR = 3.0, 0.5
END = b""


class Words(dict):
    """Numbers words in order of appearance, with their hash."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.hashes.append(xxhash.xxh64_digest(word))
        return n

    def number(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each closed by its end, and where each text begins."""
        ids: list[int] = []
        starts = []
        for text in texts:
            starts.append(len(ids))
            ids.extend(map(self.__getitem__, (text or b"").lower().split()))
            ids.append(self[END])
        return np.array(ids, dtype=np.int64), np.array(starts, dtype=np.int64)

    def hash_array(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.hashes), dtype=np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs: key (its hash) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = Words(), np.zeros(0, dtype=np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.hash_array()), pa.array(seen)], names=["key", "n"])

        for batch in small_batches(batches):
            ids, _ = words.number(batch.column(0).to_pylist())
            fresh = np.bincount(ids, minlength=len(words))
            fresh[:len(seen)] += seen
            seen = fresh
            if len(words) > HELD_WORDS:
                yield rows()
                words, seen = Words(), np.zeros(0, dtype=np.int64)
        if len(words):
            yield rows()

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return save(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "counts")


def common_counts(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (sorted) and counts of the most frequent words, at most ``most``, and the least count among them."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).where("n > 1").orderBy(F.desc("n")).limit(most).toPandas()
    fits = sizes[sizes.words.cumsum() <= most]
    least = int(fits.n.min()) if len(fits) else 1 << 62
    common = words.where(F.col("n") >= least).select("key", "n").toPandas().sort_values("key")
    return common.key.to_numpy(dtype=np.int64), common.n.to_numpy(dtype=np.int64), least


def number_texts(docs: DataFrame, learns: Column, keys: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Every row's common words as numbers (``words``; all others are the next number) and the hashes of the others (``rare``)."""
    shared = docs.sparkSession.sparkContext.broadcast((keys, counts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = shared.value
        for batch in small_batches(batches):
            words = Words()
            ids, starts = words.number(batch.column(2).to_pylist())
            hashes, stops = words.hash_array(), np.append(starts, len(ids))
            at = np.searchsorted(keys, hashes)
            common = np.append(keys, 0)[at] == hashes
            common &= at < len(keys)
            numbers = np.where(common, at, len(keys)).astype(np.int32)[ids]
            logs = np.log10(np.where(common, np.append(counts, 0)[at], 0) + 1)
            rare = ~common[ids]
            held = np.append(0, np.cumsum(rare))[stops]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(stops)), pa.array(np.add.reduceat(logs[ids], starts)),
                pa.array([numbers[a:b].tobytes() for a, b in zip(starts, stops[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(hashes[ids[rare]]))],
                names=["doc_id", "learns", "n_tokens", "logs", "words", "rare"])

    numbered = docs.select("doc_id", learns.alias("learns"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        encode, "doc_id long, learns boolean, n_tokens long, logs double, words binary, rare array<long>")
    return save(numbered.withColumn("row", F.monotonically_increasing_id()), "numbered")


def word_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of a batch of texts, and where each text begins."""
    texts = column.to_pylist()
    sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), dtype=np.int32), np.cumsum(sizes) - sizes


def before(words: np.ndarray, starts: np.ndarray, back: int, outside: int) -> np.ndarray:
    """The word ``back`` places before each; ``outside`` where the text had not begun."""
    at = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    found = np.full(len(words), outside, dtype=np.int32)
    found[back:] = words[:-back]
    return np.where(at >= back, found, outside)


def add_up(texts: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None], size: int, tasks: int,
           finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``finish`` of the sums, over all texts, of what ``add`` puts into an array of ``size`` pairs of numbers.

    Each task holds one such array; the arrays are added up part by part on the cluster.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.complex64)
        for batch in small_batches(batches, 500):
            add(total, *word_numbers(batch.column(0)))
        for part, some in enumerate(np.array_split(total, PARTS)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([some.tobytes()], pa.binary())], names=["part", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, some in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(some, dtype=np.complex64)
        for part, some in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([finish(some).tobytes()], pa.binary())],
                                             names=["part", "sums"])

    schema = "part int, sums binary"
    parts = texts.coalesce(tasks).mapInArrow(sums, schema).repartition(PARTS, "part").mapInArrow(merge, schema).collect()
    return np.frombuffer(b"".join(r.sums for r in sorted(parts)), dtype=np.float32) if parts else np.zeros(size, dtype=np.float32)


def learn_classes(texts: DataFrame, sizes: np.ndarray, tasks: int) -> np.ndarray:
    """The class of every word number, from how often the most frequent words stand next to it.

    Words are parted again and again along the direction in which their neighbours differ most.
    """
    order = np.argsort(-sizes, kind="stable")
    known = order[:CLASSED_WORDS]
    row = np.full(len(sizes) + 1, len(known))
    row[known] = np.arange(len(known))
    slot = np.minimum(row, NEIGHBOURS - 1)

    def neighbours(total: np.ndarray, words: np.ndarray, starts: np.ndarray) -> None:
        last = before(words, starts, 1, len(sizes))
        np.add.at(total, row[words] * NEIGHBOURS + slot[last], np.complex64(1))
        np.add.at(total, row[last] * NEIGHBOURS + slot[words], np.complex64(1j))

    pairs = add_up(texts, neighbours, (len(known) + 1) * NEIGHBOURS, tasks, lambda some: some.view(np.float32))
    seen = np.resize(pairs, (len(known) + 1, 2 * NEIGHBOURS))[:-1].astype(float)
    profile = np.sqrt(seen / np.maximum(1, seen.sum(axis=1, keepdims=True)))
    weight = sizes[known].astype(float)
    own = np.zeros(len(known), dtype=np.int64)
    for _ in range(CLASS_LEVELS):
        upper = np.zeros(len(known), dtype=np.int64)
        for k in np.unique(own):
            rows = np.flatnonzero(own == k)
            part = profile[rows] - np.average(profile[rows], axis=0, weights=weight[rows])
            along = part @ np.linalg.eigh((part * weight[rows, None]).T @ part)[1][:, -1]
            rows = rows[np.argsort(along, kind="stable")]
            total = np.cumsum(weight[rows])
            upper[rows] = total - weight[rows] / 2 > total[-1] / 2
        own = own * 2 + upper
    classes = np.full(len(sizes), 2 ** CLASS_LEVELS)
    classes[known] = own
    return classes


class Choices:
    """For every item of a group, the choices between two halves of the group that lead to it."""

    def __init__(self, sizes: np.ndarray, groups: np.ndarray, seed: int) -> None:
        order = np.lexsort((-sizes, groups))
        total = np.append(0, np.cumsum(sizes[order]))
        low, high = (np.searchsorted(groups[order], groups[order], side) for side in ("left", "right"))
        at = np.flatnonzero(high - low > 1)
        items, nodes, ups, odds = [at[:0]], [at[:0]], [at[:0] > 0], [total[:0] / 2]
        while len(at):
            a, b = low[at], high[at]
            split = np.clip(np.searchsorted(total, (total[a] + total[b]) / 2), a + 1, b - 1)
            up = at >= split
            items.append(order[at])
            nodes.append(split)
            ups.append(up)
            odds.append(np.log((total[b] - total[split]) / (total[split] - total[a])))
            low[at], high[at] = np.where(up, split, a), np.where(up, b, split)
            at = at[high[at] - low[at] > 1]
        item = np.concatenate(items)
        by = np.argsort(item, kind="stable")
        self.first = np.searchsorted(item[by], np.arange(len(sizes)))
        self.steps = np.bincount(item, minlength=len(sizes))
        self.node = (np.concatenate(nodes)[by] * 2 + seed).astype(np.uint32) * np.uint32(3_266_489_917)
        self.up = np.concatenate(ups)[by]
        self.odds = np.concatenate(odds)[by].astype(np.float32)

    def of(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the choices of each item stand, one after the other, and how many each has."""
        steps = self.steps[items]
        ends = np.cumsum(steps)
        return np.arange(ends[-1]) + np.repeat(self.first[items] - ends + steps, steps), steps


def features(words: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the features of the words before each word."""
    first, second, third = (before(words, starts, back, len(classes)).astype(np.uint32) for back in (1, 2, 3))
    kind = np.append(classes, classes.max() + 1).astype(np.uint32)
    found = [first, kind[first] * np.uint32(256) + kind[second], second, first * np.uint32(2_654_435_761) + second, third]
    return [(f + np.uint32(k << 27)) * np.uint32(2_246_822_519) ^ f >> np.uint32(13) for k, f in enumerate(found)]


def buckets(feature: np.ndarray, steps: np.ndarray, node: np.ndarray, size: int) -> np.ndarray:
    """The weight of a feature in each choice."""
    mixed = (np.repeat(feature, steps) ^ node) * np.uint32(668_265_263)
    return (mixed >> np.uint32(33 - size.bit_length())).astype(np.intp)


def factors(words: np.ndarray, starts: np.ndarray, classes: np.ndarray, by_class: Choices, by_word: Choices,
            rows: int = 8000) -> Iterator[tuple[slice, Choices, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The choices of class and word, some tokens at a time, with the features that each uses."""
    found = features(words, starts, classes)
    for low in range(0, len(words), rows):
        some = slice(low, low + rows)
        for choices, items, used in ((by_class, classes[words[some]], found), (by_word, words[some], found[:WORD_FEATURES])):
            yield some, choices, *choices.of(items), [f[some] for f in used]


def train(texts: DataFrame, classes: np.ndarray, by_class: Choices, by_word: Choices, size: int, tasks: int) -> np.ndarray:
    """The weight of every bucket: a Newton step from the counted model over all texts.

    The step is the gap between seen and expected choices over their variance,
    divided among the features of a choice.
    """
    shared = texts.sparkSession.sparkContext.broadcast((classes, by_class, by_word))

    def gaps(total: np.ndarray, words: np.ndarray, starts: np.ndarray) -> None:
        classes, *choices = shared.value
        for choice in choices:
            if not hasattr(choice, "gap"):
                chance = 1 / (1 + np.exp(-choice.odds))
                choice.gap = (choice.up - chance + 1j * chance * (1 - chance)).astype(np.complex64)
        for _, choice, at, steps, found in factors(words, starts, classes, *choices):
            node, gap = choice.node[at], choice.gap[at]
            for feature in found:
                np.add.at(total, buckets(feature, steps, node, size), gap)

    return add_up(texts, gaps, size, tasks, lambda some: np.clip(some.real / (SHARED * some.imag + PRIOR), -3, 3).astype(np.float32))


def score_texts(docs: DataFrame, learns: Column, most: int = COMMON_WORDS) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    Words are lower-cased runs without white space; each text ends with one
    more token.  ``score`` is the model's log10 probability of the text,
    ``base_score`` that of counted words with one added to each count.  A null
    text is an empty one.  Words never learned share one entry.
    """
    words = count_words(docs.where(learns))
    tokens, distinct = (int(n or 0) for n in words.agg(F.sum("n"), F.count("*")).first())
    keys, counts, least = common_counts(words, most)
    texts = number_texts(docs, learns, keys, counts)
    others = tokens - int(counts.sum())
    room = float(np.log10(others + distinct - len(keys) + 1))

    sizes = np.append(counts, others + 1)
    size = 1 << min(max(tokens.bit_length() - 5, 16), 22)
    tasks = max(TASKS, tokens // (16 * size))
    learned = texts.where("learns").select("words")
    classes = learn_classes(learned, sizes, tasks)
    by_class = Choices(np.bincount(classes, sizes) + 1, np.zeros(classes.max() + 1), 0)
    by_word = Choices(sizes, classes, 1)
    weights = train(learned, classes, by_class, by_word, size, tasks)
    shared = docs.sparkSession.sparkContext.broadcast((classes, by_class, by_word, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, by_class, by_word, weights = shared.value
        for batch in small_batches(batches, 500):
            words, starts = word_numbers(batch.column(batch.num_columns - 1))
            logs = np.zeros(len(words))
            for some, choice, at, steps, found in factors(words, starts, classes, by_class, by_word):
                node, odds = choice.node[at], choice.odds[at]
                for feature in found:
                    odds += weights[buckets(feature, steps, node, size)]
                chance = np.log1p(np.exp(np.where(choice.up[at], -odds, odds)))
                total = np.append(0, np.cumsum(chance, dtype=float))
                ends = np.cumsum(steps)
                logs[some] -= total[ends] - total[ends - steps]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.add.reduceat(logs, starts) / np.log(10))],
                                             names=["row", "doc_id", "n_tokens", "logs", "rare", "model"])

    scored = save(texts.select("row", "doc_id", "n_tokens", "logs", F.size("rare").alias("rare"), "words").mapInArrow(
        score, "row long, doc_id long, n_tokens long, logs double, rare int, model double"), "scores")
    looked_up = (texts.select("row", F.explode("rare").alias("key"))
                 .join(words.where(F.col("n") < least).select("key", "n"), "key")
                 .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.col("rare") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + more - F.col("rare") * room).alias("score"))
