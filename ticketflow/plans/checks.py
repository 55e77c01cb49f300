"""Validation and data-quality jobs over a store folder.

Jobs that quarantine or clean data write their output to a new folder under
the session's shared checkpoint folder (or to ``target`` when given) and
return a DataFrame read from what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators import commandlog, validation
from ticketflow.operators.common import distinct_by
from ticketflow.sources import ingest
from ticketflow.sources.tables import new_output_folder, read_table, table_path


def _store(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def validate_commands(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Label every command with the request rules it breaks; quarantine the invalid ones."""
    commands = read_table(spark, folder, "commands")
    out = target or new_output_folder(spark, "validate_commands")
    bad = (distinct_by(commands, "seq").withColumn("errors", validation.command_errors())
           .where(F.size("errors") > 0))
    bad.write.mode("errorifexists").parquet(table_path(out, "quarantine"))
    return validation.validate_commands(commands)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_records(_store(spark, folder, validation.RECORD_RULES))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_constraints(_store(spark, folder, S.STORE))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder, ("tickets", "statuses", "priorities", "categories", "history",
                               "comments", "attachments"))
    return validation.check_foreign_keys(t["tickets"], t["statuses"], t["priorities"],
                                         t["categories"], t["history"], t["comments"],
                                         t["attachments"])


def check_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder, ("commands", "tickets", "users"))
    return validation.check_targets(t["commands"], t["tickets"], t["users"])


def dedupe_commands(spark: SparkSession, folder: str) -> DataFrame:
    return commandlog.dedupe_commands(read_table(spark, folder, "commands"))


def late_commands(spark: SparkSession, folder: str) -> DataFrame:
    return commandlog.late_commands(read_table(spark, folder, "commands"))


def daily_command_volume(spark: SparkSession, folder: str) -> DataFrame:
    return commandlog.daily_command_volume(read_table(spark, folder, "commands"))


def purge_orphan_children(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Remove child rows whose ticket does not exist and write the cleaned tables.

    Per child table: rows_removed (orphan input rows, repeats each counted)
    and rows_left, counted from the written tables.
    """
    out = target or new_output_folder(spark, "purge_orphan_children")
    t = _store(spark, folder, ("tickets", "history", "comments", "attachments"))
    children = {n: t[n] for n in ("history", "comments", "attachments")}
    kept, _ = validation.purge_orphans(t["tickets"], children)
    for name, df in kept.items():
        df.write.mode("errorifexists").parquet(table_path(out, name))
    parts = []
    for name, df in children.items():
        written = spark.read.schema(S.ALL[name].schema).parquet(table_path(out, name))
        read_n = df.agg(F.count(F.lit(1))).scalar()
        left_n = written.agg(F.count(F.lit(1)).alias("rows_left"))
        parts.append(left_n.select(F.lit(name).alias("table"),
                                   (read_n - F.col("rows_left")).alias("rows_removed"),
                                   "rows_left"))
    return reduce(DataFrame.unionByName, parts)


def ingest_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the snapshot and log under fixed schemas into clean tables plus a quarantine."""
    return ingest.ingest_snapshot(spark, folder, target or new_output_folder(spark, "ingest_snapshot"))


def seed_catalogs(spark: SparkSession, folder: str, target: str | None = None,
                  seeds: dict[str, list[tuple]] | None = None) -> DataFrame:
    """Insert absent seed catalog rows (default: the service's seed lists) and write catalogs."""
    return ingest.seed_catalogs(spark, folder, target or new_output_folder(spark, "seed_catalogs"),
                                seeds)
