"""New cancers of people who already had one, against those expected from national rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import attained_agegroup, count_if
from epitables.operators import strata
from epitables.operators.records import distinct_records, included_for_incidence

PAIR = ["first_entity", "second_entity", "sex"]


def _with_first(records: DataFrame) -> DataFrame:
    """Included records with the `first` one of their subject, by year of diagnosis and record_id.
    Subjects whose first record lacks a value or has a birth after the diagnosis are left out."""
    columns = ["subject_id", "yoi", "sex", "yob", "exit_year", "entity_level_30"]
    rows = distinct_records(included_for_incidence(records), columns).where(F.col("subject_id").isNotNull() & F.col("yoi").isNotNull())
    first = F.min(F.struct("yoi", "record_id", "sex", "yob", "exit_year", "entity_level_30")).over(Window.partitionBy("subject_id"))
    rows = rows.select("record_id", "yoi", "entity_level_30", first.alias("first"))
    complete = F.col("first.yob") <= F.col("first.yoi")
    for name in ("sex", "exit_year", "entity_level_30"):
        complete = complete & F.col(f"first.{name}").isNotNull()
    return rows.where(complete)


def second_cancers(spark: SparkSession, records: DataFrame, national_incidence: DataFrame, hierarchy: DataFrame, settings: Settings) -> DataFrame:
    """Observed and expected further cancers per first entity, second entity and sex.

    A subject is at risk in every whole year after that of the first diagnosis, up to the
    exit year.  `national_incidence` holds `incidence` per 100,000 by year, sex, agegroup and
    entity.  Subjects with the same years are counted together before the years are listed.
    """
    first_year, last_year = settings.incidence_years
    rows = _with_first(records)
    from_year = F.greatest(F.col("first.yoi") + 1, F.lit(first_year))
    to_year = F.least(F.col("first.exit_year"), F.lit(last_year))
    who = [F.col("first.entity_level_30").alias("first_entity"), F.col("first.sex").alias("sex")]

    people = rows.where((F.col("record_id") == F.col("first.record_id")) & (from_year <= to_year))
    people = people.groupBy(*who, F.col("first.yob").alias("yob"), from_year.alias("from"), to_year.alias("to")).agg(F.count(F.lit(1)).alias("n"))
    years = people.withColumn("year", F.explode(F.sequence("from", "to")))
    agegroup = attained_agegroup(F.col("year"), F.col("yob"), max(settings.agegroups)).alias("agegroup")
    at_risk = years.groupBy("first_entity", "sex", "year", agegroup).agg(F.sum("n").alias("n"))
    person_years = at_risk.groupBy("first_entity", "sex").agg(F.sum("n").alias("person_years"))

    rates = national_incidence.select("year", "sex", "agegroup", F.col("entity").alias("second_entity"), "incidence")
    expected = at_risk.join(rates, ["year", "sex", "agegroup"]).groupBy(*PAIR).agg(
        F.sum(F.col("n") * F.col("incidence") / 100000).alias("_sum"), count_if(F.col("incidence").isNull()).alias("_unknown")
    )
    further = rows.where(F.col("yoi").between(from_year, to_year))
    observed = further.groupBy(*who, F.col("entity_level_30").alias("second_entity")).agg(F.count(F.lit(1)).alias("observed"))

    entities = strata.entity_dimension(hierarchy.withColumnRenamed("entity_level_30", "entity"))
    every = F.collect_set("entity").over(Window.partitionBy(F.lit(0)))
    pairs = entities.select(F.col("entity").alias("first_entity"), every.alias("every")).withColumn("second_entity", F.explode("every")).drop("every")
    out = strata.level_grid(spark, {"sex": settings.sexes}, base=pairs)
    out = strata.zero_fill(out, person_years, ["first_entity", "sex"], {"person_years": 0})
    out = strata.zero_fill(out, observed, PAIR, {"observed": 0}).join(expected, PAIR, "left")
    out = out.withColumn("expected", F.when(F.col("person_years") == 0, 0.0).when(F.col("_unknown") == 0, F.col("_sum")))
    return out.select(*PAIR, "person_years", "observed", "expected", F.try_divide("observed", "expected").alias("ratio"))
