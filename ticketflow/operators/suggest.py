"""Category suggestions for uncategorized tickets: multinomial naive Bayes on Spark.

Training is three aggregations over categorized tickets -- token counts per
(category, token), token totals and ticket counts per category -- with
add-one smoothing over the vocabulary.  Scoring joins each ticket's token
counts to the per-(token, category) log weights on the token (an equi-join
that adaptive execution splits on very common tokens), sums the evidence
per (ticket, category), and adds each category's prior and smoothing term.
Only categories that share a word with the ticket are scored; a ticket that
shares none gets the most common category.  Whole texts are used: title and
description, every token.

Evidence is summed only where all words of a ticket have met, so a task holds
the sums of its own tickets and not those of nearly all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.common import distinct_tickets, written

TOKEN = r"[^\p{L}\p{N}]+"


def ticket_tokens(tickets: DataFrame) -> DataFrame:
    """(ticket_id, token): every lower-cased word of title and description, as often as it occurs."""
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("description")))
    words = tickets.select(F.col("id").alias("ticket_id"),
                           F.explode(F.split(text, TOKEN)).alias("token"))
    return words.where(F.length("token") >= 2)


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model tables from (id, title, description, category_id) rows.

    Returns ``weights`` (token, category_id, w = log(count + 1)) and
    ``classes`` (category_id, prior = log P(c), norm = log(total_c + V)).
    """
    tokens = ticket_tokens(labelled).join(
        labelled.select(F.col("id").alias("ticket_id"), "category_id"), "ticket_id")
    per = tokens.groupBy("category_id", "token").agg(F.count(F.lit(1)).alias("count"))
    vocabulary = per.select("token").distinct().agg(F.count(F.lit(1))).scalar()
    docs = labelled.groupBy("category_id").agg(F.count(F.lit(1)).alias("docs"))
    all_docs = labelled.agg(F.count(F.lit(1))).scalar()
    totals = per.groupBy("category_id").agg(F.sum("count").alias("total"))
    classes = (docs.join(totals, "category_id", "left")
               .select("category_id",
                       (F.log(F.col("docs")) - F.log(all_docs)).alias("prior"),
                       F.log(F.coalesce("total", F.lit(0)) + vocabulary).alias("norm")))
    weights = per.select("token", "category_id", F.log(F.col("count") + 1).alias("w"))
    return weights, classes


def score(targets: DataFrame, weights: DataFrame, classes: DataFrame) -> DataFrame:
    """Best category per target ticket: ticket_id, category_id, probability."""
    tokens = ticket_tokens(targets)
    sizes = tokens.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("size"))
    per_token = written(weights.groupBy("token").agg(F.collect_list(F.struct("category_id", "w")).alias("known")))
    evidence = (tokens.join(per_token, "token").repartition("ticket_id")
                .select("ticket_id", F.inline("known"))
                .groupBy("ticket_id", "category_id").agg(F.sum("w").alias("e")))
    scored = (evidence.join(classes, "category_id").join(sizes, "ticket_id")
              .withColumn("s", F.col("prior") - F.col("size") * F.col("norm") + F.col("e")))
    # Scores are logarithms; the sum of their exponentials is taken around the best.
    best = scored.groupBy("ticket_id").agg(
        F.max(F.struct("s", (-F.col("category_id")).alias("neg_id"))).alias("best"))
    spread = (scored.join(best, "ticket_id").groupBy("ticket_id")
              .agg(F.first("best").alias("best"), F.sum(F.exp(F.col("s") - F.col("best.s"))).alias("spread")))
    common = classes.agg(F.max(F.struct("prior", (-F.col("category_id")).alias("neg_id"))).alias("c"))
    usual, prior = (common.select(f"c.{c}").scalar() for c in ("neg_id", "prior"))
    return (targets.select(F.col("id").alias("ticket_id")).join(spread, "ticket_id", "left")
            .select("ticket_id", (-F.coalesce("best.neg_id", usual)).cast("int").alias("category_id"),
                    F.coalesce(F.lit(1.0) / F.col("spread"), F.exp(prior)).alias("probability")))


def suggest_category(tickets: DataFrame, categories: DataFrame) -> DataFrame:
    """A category for every uncategorized ticket, learned from tickets in active categories."""
    t = distinct_tickets(tickets.select("id", "title", "description", "category_id"))
    usable = categories.where(F.col("active")).select(F.col("id").alias("category_id"), "code")
    labelled = t.join(usable.select("category_id"), "category_id")
    weights, classes = train(labelled)
    targets = t.where(F.col("category_id").isNull())
    return (score(targets, weights, classes)
            .join(usable.withColumnRenamed("code", "category_code"), "category_id", "left")
            .select("ticket_id", "category_id", "category_code", "probability"))
