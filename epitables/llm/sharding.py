"""Shards that each hold the corpus in its own mixture, by proportional interleaving.

Every source is shuffled by a seeded hash.  The i-th of a source's n rows gets the
fractional rank (i - u) / n, where u is a number from 0 to 1 hashed from the source, so that
sources of a few rows spread over the whole line; sorted by it, the sources interleave in proportion all
along the line, so cutting the line into equal pieces gives shards whose mixture
matches the whole to within a row per source.

Positions are counted in buckets: whole buckets by their sizes, rows inside a bucket by
a window.  No task sees a whole source or the whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, free_name, kept

# Rows that one task puts in order.
BUCKET_ROWS = 10_000
BROADCAST_ROWS = 500_000


def _position(rows: DataFrame, place: Column, order: list[Column], n_buckets: Column, within: tuple[str, ...], into: str) -> DataFrame:
    """Add `into`: each row's 0-based position by `order` among the rows equal in `within`.

    `place` is a number from 0 to below 1 that rises with `order`."""
    rows = rows.withColumn("bucket", F.floor(place * n_buckets).cast("long"))
    sizes = rows.groupBy(*within, "bucket").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy(*(within or (F.lit(0),))).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(k).alias(f"other_{k}") for k in within], F.col("bucket").alias("other_bucket"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    on = F.col("bucket") == F.col("other_bucket")
    for k in within:
        on = on & F.col(k).eqNullSafe(F.col(f"other_{k}"))
    joined = rows.join(broadcast_if_small(kept(starts), BROADCAST_ROWS), on)
    rank = F.row_number().over(Window.partitionBy(*within, "bucket").orderBy(*order)) - 1
    return joined.withColumn(into, F.col("start") + rank).drop("bucket", "start", "other_bucket", *[f"other_{k}" for k in within])


def interleave(docs: DataFrame, n_shards: int, keep: list[Column], seed: int = 0) -> DataFrame:
    """Deal `docs` into `n_shards` shards whose row counts differ by at most one.

    Returns for every row `kept` (a struct of the columns `keep`), `shard` (0 to
    n_shards - 1) and `slot` (0, 1, ... within the shard, an order in which the sources
    interleave as well).
    NULL is a source of its own; repeated rows are dealt like any others.  Reruns give
    the same assignment.
    """
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("source").alias("source"), F.col("doc_id").alias("doc_id"), mixed.alias("mixed"))
    keys = docs.select("source")
    counts = kept(keys.groupBy("source").agg(F.count(F.lit(1)).alias("n_source")))
    total = counts.agg(F.coalesce(F.sum("n_source"), F.lit(0))).first()[0]
    counts = broadcast_if_small(counts.withColumnRenamed("source", "counted"), BROADCAST_ROWS)
    rows = rows.join(counts, F.col("source").eqNullSafe(F.col("counted"))).drop("counted")
    # The upper half of the hash as a number from 0 to 1, in the order of the hash.
    place = (F.shiftright("mixed", 32) + float(1 << 31)) / float(1 << 32)
    rows = _position(rows, place, [F.col("mixed"), F.col("doc_id")], F.ceil(F.col("n_source") / BUCKET_ROWS), ("source",), "rank")
    offset = (F.shiftright(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), 32) + float(1 << 31)) / float(1 << 32)
    rows = rows.withColumn("fraction", (F.col("rank") + offset) / F.col("n_source"))
    line = [F.col("fraction"), F.col("source").asc_nulls_last()]
    rows = _position(rows, F.col("fraction"), line, F.lit(max(1, -(-total // BUCKET_ROWS))), (), "position")
    # Shard s starts at position s * total / n_shards, rounded up; all in whole numbers.
    shard = F.expr(f"position * {int(n_shards)}L div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L + {int(n_shards) - 1}L) div {int(n_shards)}L")
    return rows.withColumn("shard", shard).select("kept", F.col("shard").cast("int").alias("shard"), (F.col("position") - start).alias("slot"))


def sharded(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """`docs` with two more columns, `shard` and `slot`; where `docs` has a column of such
    a name already, the new one gets underscores."""
    dealt = interleave(docs, n_shards, [F.col(f"`{c}`") for c in docs.columns], seed)
    return dealt.select("kept.*", F.col("shard").alias(free_name(docs, "shard")), F.col("slot").alias(free_name(docs, "slot")))
