"""Connected components of a link table, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.llm.frames import gathered


def _closer(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    With `both_ways` the larger neighbours are moved, else the smaller ones; taken in
    turn, the two turn each component into a star around its smallest node, and neither
    ever makes more links than there were."""
    near = links.union(links.select("low", "high")) if both_ways else links
    least = near.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    joined = near.join(least, F.col("high") == F.col("node"))
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    `links` has two columns of node ids; NULL ids and links of a node to itself are left
    out.  Returns `node` and `component`, the smallest node that it reaches.  Nodes
    without links are not listed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = gathered(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())

    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()

    before = mark(links)
    while before[0]:
        links = gathered(_closer(_closer(links, True), False))
        now = mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
