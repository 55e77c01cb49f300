"""Scans and sinks of the ticket store.

A store is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``).  Every table is read under its declared
schema, never inferred, so column pruning and filter pushdown reach the scan.
Written results always go to a fresh folder: Parquet has no row-level
update, and a job must never overwrite the folder it is reading.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ticketflow import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, folder: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one table under its declared schema.

    With ``missing_ok`` an absent table reads as an empty DataFrame of the
    declared schema (used to create missing catalogs).
    """
    spec = S.ALL[name]
    path = table_path(folder, name)
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(path)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, table_path(folder, name))


def create_missing_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create every store table absent from ``folder`` as an empty table; leave the rest alone.

    Returns the names of the tables it created.
    """
    made = []
    for name, spec in S.ALL.items():
        if not table_exists(spark, folder, name):
            spark.createDataFrame([], spec.schema).write.mode("ignore").parquet(table_path(folder, name))
            made.append(name)
    return made


def read_jdbc_table(spark: SparkSession, url: str, name: str, source_table: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one store table from a live database, cast to its declared schema.

    With ``partition_column`` (a numeric key such as ``id``) and its bounds,
    Spark issues ``partitions`` range queries in parallel instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    spec = S.ALL[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


@dataclass(frozen=True)
class Tables:
    """The nine tables of a ticket store snapshot."""

    statuses: DataFrame
    priorities: DataFrame
    categories: DataFrame
    locations: DataFrame
    users: DataFrame
    tickets: DataFrame
    history: DataFrame
    comments: DataFrame
    attachments: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def load_store(spark: SparkSession, folder: str) -> Tables:
    """Read every store table of a snapshot folder (lazily)."""
    return Tables(**{name: read_table(spark, folder, name) for name in S.STORE})


def load_commands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commands")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and written results.

    This is the folder named by ``spark.checkpoint.dir``.  When the session
    names none, the warehouse folder (the cluster's shared table location)
    hosts a ``_checkpoints`` folder.  Either way it also becomes the
    session's checkpoint folder if none is set yet.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if named:
        folder = named.rstrip("/")
    elif current:
        return current.rstrip("/")
    else:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/ticketflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write one table into ``folder`` and read it back under the same schema.

    ``sort_within`` orders rows inside each file so that Parquet min/max
    statistics let later lookups skip row groups.
    """
    path = table_path(folder, name)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_store(tables: Tables, folder: str, only: tuple[str, ...] | None = None) -> Tables:
    """Persist the tables of a store into a new folder; returns the re-read store.

    With ``only``, just those tables are written (the others are returned
    as given).
    """
    sort_keys = {
        "tickets": ["created_at", "id"],
        "history": ["ticket_id", "id"],
        "comments": ["ticket_id", "id"],
        "attachments": ["ticket_id", "id"],
    }
    return Tables(**{
        name: (write_table(df, folder, name, sort_within=sort_keys.get(name))
               if only is None or name in only else df)
        for name, df in tables.items()
    })
