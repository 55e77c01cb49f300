"""Analytics over the command log itself: redeliveries, late arrivals, volumes.

The log is totally ordered by ``seq``.  Anything that needs "all commands
before this one" is computed without a global single-partition window:
the log is cut into ranges of about equal size, each range runs its own
window, and one row per range carries the prefix across borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators.common import carry_over, distinct_by, even_ranges


def prior_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = max(value) over all rows with a smaller ``order`` (null for the first).

    ``order`` must be unique.
    """
    laid = even_ranges(df, F.col(order))
    within = Window.partitionBy("_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = laid.withColumn("_near", F.max(value).over(within))
    return (carry_over(local, laid, [], {"_far": F.max(value)}, F.max)
            .withColumn(name, F.greatest("_near", "_far")).drop("_near", "_far"))


def late_commands(commands: DataFrame) -> DataFrame:
    """Commands whose ts is earlier than the latest ts of any command with a smaller seq."""
    c = distinct_by(commands.select("seq", "ts"), "seq")
    with_prior = prior_max(c, "seq", "ts", "_prior")
    lag = F.unix_micros("_prior") - F.unix_micros("ts")
    return (with_prior.where(F.col("ts") < F.col("_prior"))
            .select("seq", "ts", lag.alias("lag_us")))


def dedupe_commands(commands: DataFrame) -> DataFrame:
    """One row per seq: copies delivered, whether the copies differ, and the agreed values.

    Copies agree when the smallest and the largest whole-row struct of the
    seq are equal (null fields compare equal); both are partial aggregates.
    """
    cols = [c for c in S.COMMANDS.columns]
    row = F.struct(*cols)
    agg = commands.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"),
                                      F.min(row).alias("lo"), F.max(row).alias("hi"))
    conflict = ~F.col("lo").eqNullSafe(F.col("hi"))
    return agg.select(
        "seq", "copies", conflict.alias("conflict"),
        *[F.when(~conflict, F.col(f"lo.{c}")).alias(c) for c in ("ts", "op", "ticket_id")])


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_command_volume(commands: DataFrame) -> DataFrame:
    """Per UTC day and op: distinct commands and deliveries (repeats included)."""
    per_seq = (commands.groupBy(utc_day(F.col("ts")).alias("day"), "op", "seq")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_seq.groupBy("day", "op").agg(F.count(F.lit(1)).alias("commands"),
                                             F.sum("n").cast("bigint").alias("deliveries"))
