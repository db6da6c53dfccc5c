"""Incidence of recent years corrected for cases that are still to be registered.

Extracts are taken on 1 October.  The delay of a record is the number of extracts that missed
it since the first one after its year of diagnosis.  How much the count of a year grows from
one delay to the next is learnt from all earlier years that have been followed for so long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.operators import strata
from epitables.operators.records import as_of, distinct_records, included_for_incidence


def registration_delay(registered_at: Column, yoi: Column) -> Column:
    """Extracts of 1 October (UTC) that missed the record, from that of the year after `yoi` on."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(registered_at) / 86400).cast("int"))
    # Three months on, the days from 1 October lie in the next year.
    return F.greatest(F.year(F.add_months(day, 3)) - yoi - 1, F.lit(0))


def growth(cells: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """`entity`, `k` and `growth`: by how much counts grow from delay k - 1 to delay k.

    `cells` holds the number `n` of records by entity, yoi and delay.  Only years followed
    for k extracts or more count towards delay k; without any record it is 1."""
    followed = cells.where(F.col("yoi").between(first_year, last_year - 1))
    followed = followed.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(last_year) - F.col("yoi"))))
    upto = lambda delay: F.sum(F.when(F.col("delay") <= delay, F.col("n")).otherwise(0))
    sums = followed.groupBy("entity", "k").agg(upto(F.col("k")).alias("now"), upto(F.col("k") - 1).alias("before"))
    return sums.select("entity", "k", F.coalesce(F.try_divide("now", "before"), F.lit(1.0)).alias("growth"))


def delay_adjusted_counts(spark: SparkSession, records: DataFrame, entity_labels: DataFrame, settings: Settings) -> DataFrame:
    """Registered and expected final number of cases per year of diagnosis and entity, and
    the percentage registered so far."""
    first, last = settings.incidence_years
    levels = list(settings.entity_level_columns)
    seen = as_of(included_for_incidence(records), f"{last + 1}-10-01 00:00:00").where(F.col("yoi").between(first, last))
    seen = distinct_records(seen, ["yoi", "registered_at", *levels])
    delay = registration_delay(F.col("registered_at"), F.col("yoi")).alias("delay")
    # Few different cells are left before each record is repeated for its entities.
    cells = seen.groupBy("yoi", delay, *levels).agg(F.count(F.lit(1)).alias("n"))
    cells = strata.explode_entities(cells, levels).groupBy("entity", "yoi", "delay").agg(F.sum("n").alias("n"))

    counted = cells.groupBy("yoi", "entity").agg(F.sum("n").alias("cancer_record_count"))
    grid = strata.level_grid(spark, {"yoi": strata.year_range(first, last)}, base=strata.entity_dimension(entity_labels))
    out = strata.zero_fill(grid, counted, ["yoi", "entity"], {"cancer_record_count": 0})
    # A year still lacks the growth of every delay that it has not reached: one more than the year before it.
    steps = growth(cells, first, last).withColumn("yoi", F.lit(last + 1) - F.col("k")).drop("k")
    missing = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.partitionBy("entity").orderBy("yoi"))
    out = out.join(steps, ["yoi", "entity"], "left").withColumn("adjusted_count", F.col("cancer_record_count") * missing)
    completeness = F.try_divide(F.lit(100.0) * F.col("cancer_record_count"), F.col("adjusted_count"))
    return out.select("yoi", "entity", "cancer_record_count", "adjusted_count", completeness.alias("completeness"))
