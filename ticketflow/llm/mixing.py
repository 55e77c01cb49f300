"""A training mix that draws each source up to its share of words.

Documents get hash-random keys and are range-sorted within their source;
distributed prefix sums of their word counts then say which words lie within
the source's budget.  A budget above the source's size starts the same order
again, so some documents are taken twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, WORD, row_key, running_totals, stored

WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Words to draw from each source, one row per source.

    ``sizes`` has ``__source`` and ``source_size``.  Sources in code-point
    order (null last) weigh ``weights`` in turn and split ``share`` times all
    words; none gets more than ``most`` times its size, and what it can't use
    goes to the others by weight.  Sources that fill up first are those with
    the least room per weight; in that order the words left per open weight
    rise until the first source that does not fill up and fall after it, so
    their maximum is the level at which the rest share.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("__source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most
    by_room = everything.orderBy(F.col("__room") / F.col("__weight"), F.col("__source"))
    filled = F.coalesce(F.sum("__room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("__weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - filled) / open_weight
    return (sizes.withColumn("__weight", weight).withColumn("__room", room)
            .withColumn("__level", level)
            .withColumn("__level", F.max("__level").over(everything))
            .select("__source", "source_size",
                    F.least(F.col("__room").cast("double"), F.col("__level") * F.col("__weight")).alias("target")))


def plan_mix(docs: DataFrame, seed: int = 0, keep: dict[str, Column] | None = None, **shares) -> DataFrame:
    """What the mix takes of every row: row key, ``keep``, size, source_size, target, taken.

    ``taken`` counts words, repeats included; in each source they add up to
    the target, rounded down.  A null text has no words; null sources form a
    source of their own; an empty table gives no rows.
    """
    keep = keep or {}
    rows = stored(docs).select(
        *row_key(), *[c.alias(name) for name, c in keep.items()], F.col("source").alias("__source"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("__key"), word_count().alias("size"))
    rows = running_totals(rows, ["__source"], ["__key", "size", "__row", "__file"], "size", "__before", "__sum")
    sizes = rows.groupBy("__source").agg(F.max("__sum").alias("source_size"))
    targets = source_targets(sizes, **shares).withColumnRenamed("__source", "__of")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("__before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (rows.join(targets, F.col("__source").eqNullSafe(F.col("__of")))
            .select(*ROW_KEY, *keep, "size", "source_size", "target", taken.cast("long").alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed rows, with the columns of ``docs``.

    A document taken twice appears twice.  The one document of each source
    that lies across the budget gives its first words, up to the budget;
    documents without words are not part of a mix of words.
    """
    docs = stored(docs)
    plan = plan_mix(docs, seed, **shares).where("taken > 0").select(*ROW_KEY, "size", "taken")
    plan = plan.select(*ROW_KEY, F.explode(F.expr(
        "transform(sequence(1, cast(ceil(taken / size) as int)), i -> least(size, taken - (i - 1) * size))"
    )).alias("__words"), F.col("size").alias("__size"))
    spaced = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(
        F.array_join(F.slice(spaced, F.lit(1), F.col("__words").cast("int")), ""))
    return (docs.select("*", *row_key()).join(plan, ROW_KEY)
            .select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns]))
