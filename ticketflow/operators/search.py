"""A word index of tickets and their comments for free-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.common import distinct_by, distinct_tickets, existing_ids

#: A word is a run of letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


def word_index(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """How often each word stands in a ticket's texts, altogether and outside internal comments.

    Readers who may not see internal comments search ``public_occurrences``
    above zero only, so that a hit never tells them what such a comment says.
    """
    own = distinct_tickets(tickets.select("id", "title", "description")).select(
        F.col("id").alias("ticket_id"), F.explode(F.array("title", "description")).alias("text"), F.lit(True).alias("public"))
    said = (distinct_by(comments.select("id", "ticket_id", "content", "is_internal"), "id")
            .join(existing_ids(tickets), "ticket_id", "left_semi")
            .select("ticket_id", F.col("content").alias("text"), (~F.col("is_internal")).alias("public")))
    words = own.unionByName(said).select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"), "ticket_id", "public")
    return (words.groupBy(F.lower("word").alias("word"), "ticket_id")
            .agg(F.count("*").alias("occurrences"), F.count_if("public").alias("public_occurrences")))
