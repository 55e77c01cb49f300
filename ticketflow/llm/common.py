"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_output_folder

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["__file", "__row"]
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back."""
    path = new_output_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is a plain file scan, else a written copy of it."""
    plain = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    return docs if plain else save(docs, "documents")


def row_key() -> list[Column]:
    """Columns naming each row of a :func:`stored` table, alike in every scan of it."""
    # coalesce() keeps a join's "is not null" from being pushed into the Parquet
    # scan, where the row index is no stored column and would match nothing.
    return [F.xxhash64(F.col("_metadata.file_path")).alias(ROW_KEY[0]),
            F.coalesce(F.col("_metadata.row_index"), F.lit(-1)).alias(ROW_KEY[1])]


def held_out(modulus: int, remainder: int) -> Column:
    """True for the documents whose id falls into the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def running_totals(rows: DataFrame, by: list[str], order: list[str], size: str,
                   before: str, total: str) -> DataFrame:
    """Add the sum of ``size`` over the earlier rows of each group, and over the whole group.

    Rows are cut into ranges of (group, order), so a group of any size is
    spread over many tasks; only one sum per range and group is combined.
    """
    laid = save(rows.repartitionByRange(*by, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    group = Window.partitionBy(*(by or [F.lit(0)]))
    ahead = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("__range", *by).agg(F.sum(size).alias("__sum"))
    sums = sums.select(F.col("__range").alias("__r"), *[F.col(c).alias(f"__by_{c}") for c in by],
                       F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias("__ahead"),
                       F.sum("__sum").over(group).alias(total))
    same = F.col("__range") == F.col("__r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    inside = Window.partitionBy("__range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (laid.withColumn("__inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(sums, same)
            .withColumn(before, F.col("__ahead") + F.col("__inside"))
            .drop("__range", "__r", "__ahead", "__inside", *[f"__by_{c}" for c in by]))


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send Python this many rows at a time: for rows that hold long arrays."""
    before = spark.conf.get(ROWS_AT_ONCE)
    spark.conf.set(ROWS_AT_ONCE, str(rows))
    try:
        yield
    finally:
        spark.conf.set(ROWS_AT_ONCE, before)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that need much memory for each."""
    for batch in batches:
        yield from (batch.slice(low, rows) for low in range(0, batch.num_rows, rows))


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows equal in ``key`` are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(batch.schema.get_field_index(k))[batch.num_rows - 1] for k in key]
        cut = batch.num_rows
        low = 0
        while low < cut:  # first row of the last group, by bisection
            mid = (low + cut) // 2
            if [batch.column(batch.schema.get_field_index(k))[mid] for k in key] == last:
                cut = mid
            else:
                low = mid + 1
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif held and [held[-1].column(held[-1].schema.get_field_index(k))[0] for k in key] != last:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
