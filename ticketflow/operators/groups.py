"""Connected groups of linked rows, for groups of any size.

Each pass points every node at its smallest neighbour, follows the pointers to
their ends and replaces the nodes by those ends, which at least halves what is
still linked.  A node with very many links is reduced map-side or sits on the
side of a join that Spark can split, so no task has to hold all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_output_folder, write_table


def _write(df: DataFrame) -> DataFrame:
    return write_table(df, new_output_folder(df.sparkSession, "groups"), "rows")


def _once(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def connected_groups(links: DataFrame) -> DataFrame:
    """One row (node, root) per node that links (a, b) name; ``root`` is its group's smallest node.

    Links of a node to itself and repeated links change nothing; no links give no rows.
    """
    left = _write(_once(links))
    known = None
    while known is None or not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            left.select(F.col("b").alias("node"), F.col("a").alias("other")))
        up = _write(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
                    .withColumn("moved", F.lit(True)))
        while not up.where("moved").isEmpty():
            above = up.select(F.col("node").alias("root"), F.col("root").alias("above"))
            up = _write(up.drop("moved").join(above, "root")
                        .select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")))
        up = up.drop("moved")
        of_a, of_b = (up.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        left = _write(_once(left.join(of_a, "a").join(of_b, "b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))
        higher = up.select(F.col("node").alias("root"), F.col("root").alias("above"))
        known = up if known is None else known.join(higher, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"))
    return _write(known)
