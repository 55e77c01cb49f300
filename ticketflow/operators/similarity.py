"""Tickets with similar titles: reports of one incident, and solved cases to learn from.

A title counts as the set of its words.  Similar sets are found over an index
of their rarest words: two sets that share enough words must meet in one of the
first few, and how few follows from both sizes.  Titles repeat a lot, so sets are
compared once however many tickets carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.common import code_lookup, distinct_tickets, last_before, top_k_within
from ticketflow.operators.groups import connected_groups
from ticketflow.operators.reports import STATUS_CHANGED
from ticketflow.sources.tables import new_output_folder, write_table

OPEN_CODES = ("pendiente", "asignada", "en_proceso")
SOLVED_CODES = ("resuelta", "cerrada")
SOLVED_NAME = "Resuelta"
HOUR = 3_600_000_000


def _write(df: DataFrame) -> DataFrame:
    return write_table(df, new_output_folder(df.sparkSession, "similarity"), "rows")


def title_words(title: Column) -> Column:
    """The distinct words of a title in lower case, sorted: longest runs of letters and digits."""
    runs = F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` (node, words, ...) with each set's words ordered from the rarest to the most frequent."""
    each = sets.select("node", F.explode("words").alias("word"))
    counts = _write(each.groupBy("word").agg(F.count("*").alias("n")))
    ordered = each.join(counts, "word").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_ranked"))
    return sets.join(ordered, "node").withColumn("words", F.col("_ranked.word")).drop("_ranked")


def similar_sets(left: DataFrame, right: DataFrame, share: tuple[int, int], keys: tuple[str, ...] = (),
                 also: Column | None = None) -> DataFrame:
    """Pairs (a, b, both, either) of sets that share at least ``share`` (numerator, denominator) of all their words.

    Both sides hold (node, words) with words in one common order, and ``keys``
    that must be equal.  ``also`` is a further condition on the columns of ``l`` and
    ``r``.  A pair appears once for each key it meets under.
    """
    num, den = share
    n = F.size("words")

    def indexed(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each set under the words that a partner of each possible size must share one of."""
        sizes = F.sequence(F.ceil(n * num / den).cast("int"), F.floor(n * den / num).cast("int"))
        # Two sets of n and m words that are similar have this many in common.
        least = F.ceil((F.col(own) + F.col(other)) * num / (num + den)).cast("int")
        return (rows.withColumn(own, n).withColumn(other, F.explode(sizes))
                .withColumn("word", F.explode(F.slice("words", F.lit(1), F.greatest(F.lit(0), F.col(own) - least + 1)))))

    met = ["word", "n_left", "n_right", *keys]
    a, b = indexed(left, "n_left", "n_right").alias("l"), indexed(right, "n_right", "n_left").alias("r")
    shared = F.array_intersect("l.words", "r.words")
    both, either = F.size(shared), F.col("l.n_left") + F.col("l.n_right") - F.size(shared)
    # Several shared words lead to the same pair; only the first of them counts.
    alike = (F.element_at(shared, 1) == F.col("l.word")) & (den * both >= num * either)
    on = alike if also is None else alike & also
    for k in met:
        on = on & (F.col(f"l.{k}") == F.col(f"r.{k}"))
    return a.join(b, on).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"), both.alias("both"), either.alias("either"))


def repeat_reports(tickets: DataFrame, hours: int = 72, share: tuple[int, int] = (3, 4)) -> DataFrame:
    """Tickets that report an incident another ticket reports too.

    Tickets are linked if they name one place, were filed at most ``hours`` apart
    and their titles share at least ``share`` of their words; links chain.
    Tickets of one title and place that follow each other closely form a run, and
    only runs are compared with others.
    """
    span = hours * HOUR
    words = title_words(F.col("title"))
    place = F.coalesce(F.col("location_id").cast("string"), F.lit(""))
    rows = (distinct_tickets(tickets.select("id", "title", "location_id", "created_at"))
            .select("id", "created_at", place.alias("place"), words.alias("words")).where(F.size("words") > 0)
            .withColumn("report", F.concat_ws(" ", F.concat("place", F.lit("/")), "words"))
            .withColumn("filed", F.unix_micros("created_at")))
    order = ["filed", "id"]
    previous = last_before(rows.withColumn("at", F.col("filed")), "report", order, ["at"])
    opens = F.col("at_before").isNull() | (F.col("filed") - F.col("at_before") > span)
    begun = last_before(previous.withColumn("opener", F.when(opens, F.col("id"))).drop("at", "at_before"), "report", order, ["opener"])
    filed = _write(begun.select("id", "place", "words", "filed", F.coalesce("opener", "opener_before").alias("run")))
    runs = _write(filed.groupBy("run").agg(F.min("id").alias("node"), F.min("filed").alias("start"), F.max("filed").alias("end"),
                                           F.first("place").alias("place"), F.first("words").alias("words")))
    # Runs at most one span apart have a period in common, if each counts the one after its end too.
    periods = F.sequence(F.floor(F.col("start") / span), F.floor(F.col("end") / span) + 1)
    spread = rarest_first(runs.drop("run")).withColumn("period", F.explode(periods))
    close = (F.col("l.start") - F.col("r.end") <= span) & (F.col("r.start") - F.col("l.end") <= span)
    links = similar_sets(spread, spread, share, ("place", "period"), close & (F.col("l.node") != F.col("r.node")))
    joined = runs.select("run", "node").join(connected_groups(links.select("a", "b")), "node", "left")
    incidents = _write(joined.select("run", F.coalesce("root", "node").alias("incident_id")))
    named = _write(filed.select("id", "run").join(incidents, "run"))
    sizes = _write(named.groupBy("incident_id").agg(F.count("*").alias("reports")).where("reports > 1"))
    return named.join(sizes, "incident_id").select(F.col("id").alias("ticket_id"), "incident_id", "reports")


def similar_solved(tickets: DataFrame, statuses: DataFrame, history: DataFrame, k: int = 3,
                   share: tuple[int, int] = (1, 2)) -> DataFrame:
    """For every open ticket the ``k`` solved tickets with the most similar titles, and how they were solved.

    Only titles that share at least ``share`` of their words count; ties go to the
    later ticket.  The solution is the note of the last move to the solved status.
    """
    words = title_words(F.col("title"))
    rows = _write(distinct_tickets(tickets.select("id", "title", "status_id", "created_at"))
                  .join(code_lookup(statuses, "status"), "status_id")
                  .where(F.col("status_code").isin(*OPEN_CODES, *SOLVED_CODES))
                  .select("id", "created_at", words.alias("words"), F.col("status_code").isin(*SOLVED_CODES).alias("solved"))
                  .where(F.size("words") > 0).withColumn("node", F.array_join("words", " ")))
    sets = _write(rarest_first(rows.groupBy("node").agg(
        F.first("words").alias("words"), F.max("solved").alias("solved"), F.min("solved").alias("all_solved"))))
    pairs = similar_sets(sets.where(~F.col("all_solved")), sets.where("solved"), share)
    latest = [F.col("created_at").desc(), F.col("solved_id").desc()]
    solved = _write(top_k_within(rows.where("solved").select(F.col("node").alias("b"), F.col("id").alias("solved_id"), "created_at"),
                                 "b", latest, k, "solved_id", "rank").drop("rank"))
    scored = pairs.select("a", "b", (F.col("both") / F.col("either")).alias("score")).join(solved, "b")
    best = _write(top_k_within(scored, "a", [F.col("score").desc(), *latest], k, "solved_id"))
    solutions = (history.where((F.col("action") == STATUS_CHANGED) & (F.col("new_value") == SOLVED_NAME))
                 .groupBy(F.col("ticket_id").alias("solved_id"))
                 .agg(F.max_by("description", F.struct("changed_at", "id")).alias("solution")))
    told = _write(best.join(solutions.join(best.select("solved_id").distinct(), "solved_id", "left_semi"), "solved_id", "left"))
    return (rows.where(~F.col("solved")).select(F.col("id").alias("ticket_id"), F.col("node").alias("a")).join(told, "a")
            .select("ticket_id", "position", "solved_id", "score", "solution"))
