"""Benjamini-Hochberg adjustment over all cells of a comparison at once.

With n non-NULL p-values, the i-th smallest p gets min over j >= i of p_j * n / j,
capped at 1; tied p-values take their highest rank and so get equal results; NULL
stays NULL.

A window ordered by p over the whole table would put every row in one task. The
adjustment is instead computed over the *distinct* p-values, split into buckets by
a fixed monotone function of p (linear steps of 1/1024 above 1/1024, logarithmic
steps below, and a bucket of its own for 0). Running counts and suffix minima are
taken inside each bucket in parallel; the per-bucket totals form a table whose size
is bounded by the number of buckets, and their offsets and suffix minima are
combined there. The adjusted values are joined back to the cells on p.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LINEAR = 1024


def _bucket(p):
    """Monotone non-decreasing bucket number of a p-value in [0, 1]."""
    linear = F.floor(p * F.lit(float(_LINEAR)))
    logarithmic = F.lit(-1) - F.floor(-F.log2(p) * F.lit(16.0))
    return (
        F.when(p <= F.lit(0.0), F.lit(-(10**6)))
        .when(p >= F.lit(1.0 / _LINEAR), linear)
        .otherwise(logarithmic)
        .cast("long")
    )


def bh_adjusted(pvalues: DataFrame, p_col: str = "p_value", out_col: str = "p_value_bh") -> DataFrame:
    """Map every distinct non-NULL p-value of `pvalues` to its adjusted value.

    Returns a table (`p_col`, `out_col`) with one row per distinct p-value.
    """
    p = F.col(p_col)
    distinct = pvalues.where(p.isNotNull()).groupBy(p_col).agg(F.count(F.lit(1)).alias("_c"))
    distinct = distinct.withColumn("_b", _bucket(p))
    in_bucket = Window.partitionBy("_b").orderBy(p_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct = distinct.withColumn("_cum", F.sum("_c").over(in_bucket))

    # Per-bucket totals: one row per bucket, bounded by the bucket count.
    totals = distinct.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    ordered = Window.orderBy("_b")
    totals = totals.select(
        "_b",
        (F.sum("_bc").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bc")).alias(
            "_offset"
        ),
        F.sum("_bc").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    ranked = distinct.join(F.broadcast(totals), "_b")
    ranked = ranked.withColumn("_q", p * F.col("_n") / (F.col("_offset") + F.col("_cum")))
    suffix = Window.partitionBy("_b").orderBy(F.col(p_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranked.withColumn("_qmin", F.min("_q").over(suffix))

    later = ranked.groupBy("_b").agg(F.min("_q").alias("_bq"))
    later = later.select(
        "_b",
        F.min("_bq").over(Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"),
    )
    out = ranked.join(F.broadcast(later), "_b")
    adjusted = F.least(F.lit(1.0), F.col("_qmin"), F.coalesce(F.col("_after"), F.lit(1.0)))
    return out.select(p_col, adjusted.alias(out_col))


def with_bh(
    df: DataFrame, p_col: str = "p_value", out_col: str = "p_value_bh", materialise: bool = True
) -> DataFrame:
    """Add the Benjamini-Hochberg adjusted p-value of each row, pooled over all rows.

    The adjustment reads `df` through several branches (distinct p-values, bucket
    totals, the join back). With `materialise`, `df` is first evaluated once into a
    reliable checkpoint in the session's checkpoint folder, so the p-values are not
    recomputed per branch and the result does not depend on executors that may be lost.
    """
    if materialise:
        df = df.checkpoint(eager=True)
    # Cells without a test stay out of the join, where they would all share one key.
    tested = df.where(F.col(p_col).isNotNull())
    adjusted = tested.join(bh_adjusted(tested.select(p_col), p_col, out_col), p_col, "left")
    untested = df.where(F.col(p_col).isNull()).withColumn(out_col, F.lit(None).cast("double"))
    return adjusted.unionByName(untested)
