"""Loading a snapshot into clean tables, and seeding catalogs.

Ingest reads every table under its declared schema, collapses identical
repeated rows, labels each distinct row with the record rules it breaks and
splits the table into clean rows and a quarantine.  Seeding inserts catalog
rows whose code is absent and never changes existing rows, so running it
twice equals running it once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.sources import seeds as seed_rows
from ticketflow.sources.tables import new_output_folder, read_table, table_path, write_table

# References checked on ingest: (table, column) -> referenced table (by its id).
REFERENCES = {
    ("tickets", "status_id"): "statuses",
    ("tickets", "priority_id"): "priorities",
    ("tickets", "category_id"): "categories",
    ("tickets", "location_id"): "locations",
    ("history", "ticket_id"): "tickets",
    ("comments", "ticket_id"): "tickets",
    ("attachments", "ticket_id"): "tickets",
}

QUARANTINE = "_quarantine"
QUARANTINE_SCHEMA = "table string, key string, rules array<string>, row string"


def _rules(pairs: list[tuple[Column, str]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in pairs])))


def _small(df: DataFrame) -> DataFrame:
    """``df`` written and read back, so that joins know its size and can broadcast it."""
    return write_table(df, new_output_folder(df.sparkSession, "ingest_keys"), "rows")


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``, with ``_dup``: whether another distinct row has the same key.

    A row whose key occurs once is distinct.  Only keys are counted over the
    whole table; full rows are compared where a key is missing or repeated.
    """
    named = df.where(F.col(key).isNotNull())
    often = _small(named.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key))
    several = named.join(often, key, "left_semi").distinct()
    repeated = _small(several.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key, F.lit(True).alias("_dup")))
    return (named.join(often, key, "left_anti").withColumn("_dup", F.lit(False))
            .unionByName(df.where(F.col(key).isNull()).distinct().withColumn("_dup", F.lit(False)))
            .unionByName(several.join(repeated, key, "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))))


def label_rows(name: str, df: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with a ``_rules`` array of the rules each breaks."""
    spec = S.ALL[name]
    key = spec.key
    labelled = distinct_rows(df, key)
    checks = [(F.col(c).isNull(), f"{c}_missing") for c in spec.required]
    if name == "commands":
        checks.append((F.col("op").isNotNull() & ~F.col("op").isin(*S.COMMAND_OPS), "unknown_op"))
        return labelled.drop("_dup").withColumn("_rules", _rules(checks))

    checks += [(F.length(c) > n, f"{c}_length") for c, n in spec.lengths.items()]
    checks.append((F.col("_dup"), "duplicate_key"))
    for (table, column), target in REFERENCES.items():
        if table != name:
            continue
        # Ids without a target are few, unlike the rows that would have to meet their targets.
        dangling = _small(df.where(F.col(column).isNotNull()).select(column).distinct()
                          .join(raw[target].select(F.col("id").alias(column)), column, "left_anti")
                          .withColumn(f"_no_{column}", F.lit(True)))
        labelled = labelled.join(dangling, column, "left")
        checks.append((F.col(f"_no_{column}").isNotNull(), f"{column}_dangling"))
    out = labelled.withColumn("_rules", _rules(checks))
    return out.select(*spec.columns, "_rules")


def ingest_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read, de-duplicate and check every table; write clean tables and a quarantine.

    Returns per table: rows_read, rows_kept and rows_quarantined, counted from
    the written output.  Labelled rows are written once to the shared
    checkpoint folder, so both halves of a table come from the same rows even
    when an executor is lost.
    """
    staging = new_output_folder(spark, "labelled_rows")
    raw = {name: read_table(spark, source, name) for name in S.ALL}
    for name, df in raw.items():
        labelled = write_table(label_rows(name, df, raw), staging, name)
        (labelled.where(F.size("_rules") == 0).drop("_rules")
         .write.mode("errorifexists").parquet(table_path(target, name)))
        key = S.ALL[name].key
        bad = labelled.where(F.size("_rules") > 0).select(
            F.lit(name).alias("table"), F.col(key).cast("string").alias("key"),
            F.col("_rules").alias("rules"),
            F.to_json(F.struct(*S.ALL[name].columns)).alias("row"))
        bad.write.mode("append").parquet(table_path(target, QUARANTINE))

    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(table_path(target, QUARANTINE))
    q_counts = quarantine.groupBy("table").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    reads = [raw[n].agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table", F.lit(n))
             for n in S.ALL]
    kept = [spark.read.schema(S.ALL[n].schema).parquet(table_path(target, n))
            .agg(F.count(F.lit(1)).alias("rows_kept")).withColumn("table", F.lit(n))
            for n in S.ALL]
    return (reduce(DataFrame.unionByName, reads)
            .join(reduce(DataFrame.unionByName, kept), "table")
            .join(q_counts, "table", "left")
            .select("table", "rows_read", "rows_kept",
                    F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined")))


def seed_table(spark: SparkSession, catalog: str, rows: list[tuple]) -> DataFrame:
    """A seed list as a DataFrame with its list position (``_pos``)."""
    cols = seed_rows.SEED_COLUMNS[catalog]
    spec = S.CATALOGS[catalog]
    types = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    ddl = ", ".join(["_pos int", *[f"{c} {types[c]}" for c in cols]])
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ddl)


def seed_catalog(current: DataFrame, seed: DataFrame, catalog: str) -> DataFrame:
    """Current rows plus the seed rows whose code no current row has (active or not).

    New ids continue above the largest id present, in seed-list order; a
    code repeated within the seed list is inserted once.
    """
    spec = S.CATALOGS[catalog]
    first = (seed.groupBy("code").agg(F.min("_pos").alias("_pos"))
             .join(seed, ["code", "_pos"]))
    absent = first.join(current.select("code"), "code", "left_anti")
    top = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    # The seed list is a bounded parameter, so numbering it in one ordered
    # window is cheap; the catalog itself is only read for its codes and top id.
    numbered = absent.withColumn("_n", F.row_number().over(Window.orderBy("_pos")))
    defaults = {"active": F.lit(True), "sort_order": F.lit(0),
                "created_at": F.current_timestamp()}
    new = numbered.select(
        (F.col("_n") + top.scalar()).cast("int").alias("id"),
        *[(F.col(f.name) if f.name in seed.columns else
           defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
          for f in spec.schema.fields if f.name != "id"])
    return current.unionByName(new)


def seed_catalogs(spark: SparkSession, source: str, target: str,
                  seeds: dict[str, list[tuple]] | None = None) -> DataFrame:
    """Create missing catalogs, insert absent seed codes and write the catalogs to ``target``.

    Returns one row per catalog row after the run: catalog, id, code, name, active.
    """
    seeds = seed_rows.DEFAULT_SEEDS if seeds is None else seeds
    parts = []
    for catalog in S.CATALOGS:
        current = read_table(spark, source, catalog, missing_ok=True)
        rows = seeds.get(catalog, [])
        result = seed_catalog(current, seed_table(spark, catalog, rows), catalog) if rows else current
        path = table_path(target, catalog)
        result.write.mode("errorifexists").parquet(path)
        written = spark.read.schema(S.CATALOGS[catalog].schema).parquet(path)
        parts.append(written.select(F.lit(catalog).alias("catalog"), "id", "code", "name", "active"))
    return reduce(DataFrame.unionByName, parts)
