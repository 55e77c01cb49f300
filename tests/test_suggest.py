"""Category suggestions: held-out accuracy on tickets whose text carries the category."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ticketflow.operators import suggest
from ticketflow.plans import reports

# Made-up vocabulary: each category has its own words, plus shared filler.
WORDS = {
    1: ["wifi", "red", "router", "señal", "conexión"],
    2: ["proyector", "pantalla", "cable", "hdmi", "audio"],
    3: ["silla", "mesa", "puerta", "ventana", "cerradura"],
}
FILLER = ["el", "la", "en", "aula", "piso", "no", "funciona", "desde", "ayer"]


def _tickets(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        cat = rnd.choice(list(WORDS))
        words = rnd.choices(WORDS[cat], k=2) + rnd.choices(FILLER, k=4)
        rnd.shuffle(words)
        rows.append((i, " ".join(words[:3]).title(), " ".join(words[3:]), cat))
    return spark.createDataFrame(rows, "id long, title string, description string, category_id int")


def test_held_out_accuracy(spark):
    t = _tickets(spark)
    test_part = F.col("id") % 5 == 0
    weights, classes = suggest.train(t.where(~test_part))
    held = t.where(test_part)
    pred = suggest.score(held.drop("category_id"), weights, classes)
    joined = pred.join(held.select(F.col("id").alias("ticket_id"),
                                   F.col("category_id").alias("truth")), "ticket_id")
    accuracy = joined.agg(F.avg((F.col("category_id") == F.col("truth")).cast("double"))).first()[0]
    assert joined.count() == held.count()
    assert accuracy > 0.9
    assert joined.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0


def test_every_uncategorized_ticket_gets_an_active_category(spark, sf01):
    from ticketflow.sources.tables import read_table

    got = reports.suggest_category(spark, sf01)
    tickets = read_table(spark, sf01, "tickets")
    uncategorized = tickets.where(F.col("category_id").isNull()).select("id").distinct().count()
    assert got.count() == uncategorized
    active = read_table(spark, sf01, "categories").where("active").select(
        F.col("id").alias("category_id"))
    assert got.join(active, "category_id", "left_anti").count() == 0


def test_evidence_is_summed_where_a_tickets_words_have_met(spark):
    t = _tickets(spark, 60)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = suggest.score(t.drop("category_id"), *suggest.train(t))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(ticket_id#\w+, (category_id|token)#", plan)
