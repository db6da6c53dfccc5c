"""Vital status per person from tumour records and death certificates together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIVE, DEAD, LOST = 1, 2, 3


def reconciled(records: DataFrame, certificates: DataFrame) -> DataFrame:
    """One row per subject of `records`: `vit_sta`, `death_year`, the `source` that reports the
    death, and whether the years of death disagree or a diagnosis follows the death.

    A certificate outweighs the records: the year of death is the earliest certified one.
    Only minima, maxima and flags are kept per subject, so repeated rows change nothing.
    Rows without a subject_id belong to nobody and are left out.
    """
    dead = F.col("vit_sta") == DEAD
    people = records.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.coalesce(F.bool_or(dead), F.lit(False)).alias("_dead"),
        F.coalesce(F.bool_or(F.col("vit_sta") == ALIVE), F.lit(False)).alias("_alive"),
        F.min(F.when(dead, F.col("exit_year"))).alias("_first_exit"),
        F.max(F.when(dead, F.col("exit_year"))).alias("_last_exit"),
        F.max("yoi").alias("_last_yoi"),
    )
    certified = certificates.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.lit(True).alias("_certified"), F.min("year").alias("_first_year"), F.max("year").alias("_last_year")
    )
    both = people.join(certified, "subject_id", "left").withColumn("_certified", F.coalesce("_certified", F.lit(False)))
    source = (
        F.when(F.col("_certified") & F.col("_dead"), "both")
        .when(F.col("_certified"), "certificate")
        .when(F.col("_dead"), "records")
        .otherwise("none")
    )
    status = F.when(F.col("_certified") | F.col("_dead"), DEAD).when(F.col("_alive"), ALIVE).otherwise(LOST)
    death_year = F.when(F.col("_certified"), F.col("_first_year")).otherwise(F.col("_last_exit"))
    disputed = F.least("_first_year", "_first_exit") < F.greatest("_last_year", "_last_exit")
    return both.select(
        "subject_id", status.alias("vit_sta"), death_year.cast("int").alias("death_year"), source.alias("source"),
        F.coalesce(disputed, F.lit(False)).alias("year_disputed"),
        F.coalesce(F.col("_last_yoi") > death_year, F.lit(False)).alias("diagnosed_after_death"),
    )
