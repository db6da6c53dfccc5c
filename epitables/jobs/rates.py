"""Rate jobs and caller-statistic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.jobs.common import SETTINGS, load
from epitables.operators import callbacks, counts, rates
from epitables.operators.records import distinct_records, included_for_incidence

# Standard weights of the age-adjusted rates: age group a weighs 19 - a.
STANDARD_WEIGHTS = {a: 19 - a for a in range(1, 19)}

_INCIDENCE_CELLS = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT record_id, yoi, sex, region, agegroup, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT record_id, yoi, sex, region, agegroup, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT record_id, yoi, sex, region, agegroup, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
), cnt AS (
  SELECT yoi, sex, region, agegroup, entity, count(*) AS n FROM ent
  WHERE region BETWEEN 11 AND 15 GROUP BY ALL
  UNION ALL SELECT yoi, sex, 10, agegroup, entity, count(*) FROM ent GROUP BY yoi, sex, agegroup, entity
), cells AS (
  SELECT y.range::INT AS year, s.range::INT AS sex, r.range::INT AS region, a.range::INT AS agegroup, e.entity,
         coalesce(c.n, 0)::BIGINT AS cancer_record_count
  FROM range(1990, 2023) y, range(1, 3) s, range(10, 16) r, range(1, 19) a,
       (SELECT DISTINCT entity FROM entity_labels) e
  LEFT JOIN cnt c ON c.yoi = y.range AND c.sex = s.range AND c.region = r.range AND c.agegroup = a.range
    AND c.entity = e.entity
  WHERE r.range = 10 OR y.range >= 2000
), rated AS (
  SELECT cells.*, p.pop_midyear,
         CASE WHEN p.pop_midyear > 0 THEN 100000.0 * cancer_record_count / p.pop_midyear END AS incidence
  FROM cells LEFT JOIN population_midyear p USING (year, sex, region, agegroup)
)
"""

INCIDENCE_RATE_SQL = _INCIDENCE_CELLS + "SELECT * FROM rated"

STANDARDISED_INCIDENCE_RATE_SQL = _INCIDENCE_CELLS + """
SELECT year, sex, region, entity,
       CASE WHEN count(*) FILTER (WHERE incidence IS NULL) = 0 AND count(DISTINCT agegroup) = 18
            THEN sum((19 - agegroup) * incidence) / sum(19 - agegroup) END AS incidence_adjusted,
       CASE WHEN sum(pop_midyear) > 0 THEN 100000.0 * sum(cancer_record_count) / sum(pop_midyear) END AS incidence_crude
FROM rated GROUP BY ALL
"""

_MORTALITY_CELLS = """
WITH d AS (
  SELECT year, sex, region, agegroup, entity, sum(cancer_death_count) AS n FROM death_counts GROUP BY ALL
), cells AS (
  SELECT y.range::INT AS year, s.range::INT AS sex, r.range::INT AS region, a.range::INT AS agegroup, e.entity,
         coalesce(d.n, 0)::BIGINT AS cancer_death_count
  FROM range(1990, 2023) y, range(1, 3) s, range(10, 16) r, range(1, 19) a,
       (SELECT DISTINCT entity FROM entity_labels) e
  LEFT JOIN d ON d.year = y.range AND d.sex = s.range AND d.region = r.range AND d.agegroup = a.range
    AND d.entity = e.entity
), rated AS (
  SELECT cells.*, p.pop_midyear,
         CASE WHEN p.pop_midyear > 0 THEN 100000.0 * cancer_death_count / p.pop_midyear END AS mortality
  FROM cells LEFT JOIN population_midyear p USING (year, sex, region, agegroup)
)
"""

MORTALITY_RATE_SQL = _MORTALITY_CELLS + "SELECT * FROM rated"

STANDARDISED_MORTALITY_RATE_SQL = _MORTALITY_CELLS + """
SELECT year, sex, region, entity,
       CASE WHEN count(*) FILTER (WHERE mortality IS NULL) = 0 AND count(DISTINCT agegroup) = 18
            THEN sum((19 - agegroup) * mortality) / sum(19 - agegroup) END AS mortality_adjusted
FROM rated GROUP BY ALL
"""

CUSTOM_ENTITY_STATISTIC_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, yob, sex, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT rec.*, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT rec.*, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT rec.*, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
)
SELECT entity, count(*)::BIGINT AS n_records, median(yoi - yob)::DOUBLE AS median_age,
       (count(*) FILTER (WHERE sex = 1))::DOUBLE / count(*) AS share_male
FROM ent GROUP BY entity
"""


def _incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = counts.incidence_counts(spark, load(spark, data_dir, "tumour_records"),
                                  load(spark, data_dir, "entity_labels"), SETTINGS)
    return inc.withColumnRenamed("yoi", "year")


def incidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude incidence per 100,000 for every incidence cell."""
    return rates.crude_rate(_incidence(spark, data_dir), load(spark, data_dir, "population_midyear"),
                            "cancer_record_count", "incidence")


def mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude cancer mortality per 100,000 on the full mortality grid."""
    deaths = rates.death_count_grid(spark, load(spark, data_dir, "death_counts"),
                                    load(spark, data_dir, "entity_labels"), SETTINGS)
    return rates.crude_rate(deaths, load(spark, data_dir, "population_midyear"), "cancer_death_count", "mortality")


def standardised_incidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-adjusted and crude incidence per year, sex, region and entity."""
    return rates.standardised_rate(incidence_rate(spark, data_dir), STANDARD_WEIGHTS, "incidence",
                                   "incidence_adjusted", "cancer_record_count", "incidence_crude")


def standardised_mortality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-adjusted cancer mortality per year, sex, region and entity."""
    return rates.standardised_rate(mortality_rate(spark, data_dir), STANDARD_WEIGHTS, "mortality",
                                   "mortality_adjusted")


def custom_entity_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: records, median age at diagnosis and share of male patients."""
    levels = list(SETTINGS.entity_level_columns)
    n = F.count(F.lit(1))
    return callbacks.per_entity(
        distinct_records(included_for_incidence(load(spark, data_dir, "tumour_records")),
                                ["sex", "yoi", "yob", *levels]),
        levels,
        [
            n.cast("long").alias("n_records"),
            F.median(F.col("yoi") - F.col("yob")).cast("double").alias("median_age"),
            (F.sum(F.when(F.col("sex") == 1, 1).otherwise(0)) / n).cast("double").alias("share_male"),
        ],
    )


# Included distinct records and mean age at diagnosis by sex, once per entity level.
PER_LEVEL_STATISTIC_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, sex, yoi, yob, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
)
""" + "UNION ALL".join(
    f"""
SELECT sex, {level} AS entity, count(*)::BIGINT AS n_records, avg(yoi - yob)::DOUBLE AS mean_age,
       '{level}' AS entity_level
FROM rec WHERE {level} IS NOT NULL GROUP BY sex, {level}
"""
    for level in ("entity_level_10", "entity_level_20", "entity_level_30")
)


def per_level_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included records and mean age at diagnosis by sex, once per entity level,
    stacked under entity with the level it came from."""
    levels = list(SETTINGS.entity_level_columns)
    records = distinct_records(
        included_for_incidence(load(spark, data_dir, "tumour_records")), ["sex", "yoi", "yob", *levels]
    )

    def statistic(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_records"), F.avg(F.col("yoi") - F.col("yob")).alias("mean_age")
        )

    return callbacks.per_level(records, levels, statistic, by=["sex"])
