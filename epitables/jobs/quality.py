"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.jobs.common import SETTINGS, load, written_table
from epitables.operators import quality

DEATHS_BY_PERIOD_SQL = """
SELECT sex, (1993 + 5 * floor((least(year, 2018) - 1993) / 5))::INT AS period_5, entity, region,
       sum(cancer_death_count)::BIGINT AS cancer_death_count
FROM death_counts
WHERE year >= 1993 AND sex IN (1, 2) AND region BETWEEN 10 AND 15
GROUP BY ALL
"""

_QUALITY_RECORDS = """
WITH rec AS (
  SELECT DISTINCT record_id, sex, period_5, region, bod, excl_imp_total, excl_imp_icd10conversion,
         excl_imp_entitymissing, excl_imp_benign, excl_imp_duplicate, excl_surv_total, excl_surv_age,
         excl_surv_dco, excl_surv_autopsy, excl_surv_negativefou, excluded_multiple,
         entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records
), ent AS (
  SELECT rec.*, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT rec.*, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT rec.*, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
), both_regions AS (
  SELECT ent.* REPLACE (10 AS region) FROM ent
  UNION ALL SELECT * FROM ent WHERE region BETWEEN 11 AND 15
), grid AS (
  SELECT s.range::INT AS sex, p.p::INT AS period_5, e.entity, r.range::INT AS region
  FROM range(1, 3) s, (SELECT unnest([1993, 1998, 2003, 2008, 2013, 2018]) AS p) p,
       (SELECT DISTINCT entity FROM entity_labels) e, range(10, 16) r
)
"""

QUALITY_GENERAL_SQL = _QUALITY_RECORDS + """
, c AS (
  SELECT sex, period_5, entity, region, count(*) AS n,
         count(*) FILTER (WHERE bod IN (5, 6, 7)) AS mv, count(*) FILTER (WHERE bod = 0) AS dco
  FROM both_regions WHERE excl_imp_total = 0 GROUP BY ALL
), d AS (""" + DEATHS_BY_PERIOD_SQL + """)
SELECT g.sex, g.period_5, g.entity, g.region, coalesce(c.n, 0)::BIGINT AS no_cases_included,
       round_even(100.0 * c.mv / nullif(c.n, 0), 2) AS pct_mv,
       round_even(100.0 * c.dco / nullif(c.n, 0), 2) AS pct_dco,
       coalesce(d.cancer_death_count, 0)::BIGINT AS cancer_death_count,
       coalesce(round_even(coalesce(d.cancer_death_count, 0) / nullif(c.n, 0), 4), 0)::DOUBLE AS ratio_mi
FROM grid g LEFT JOIN c USING (sex, period_5, entity, region) LEFT JOIN d USING (sex, period_5, entity, region)
"""

# The same by year of diagnosis; sub-regions begin in 2000.
QUALITY_GENERAL_BY_YEAR_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, sex, region, bod, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (SELECT DISTINCT * EXCLUDE (entity_level_10, entity_level_20, entity_level_30),
                  unnest([entity_level_10, entity_level_20, entity_level_30]) AS entity FROM rec),
c AS (
  SELECT yoi, sex, entity, r AS region, count(*) AS n, count(*) FILTER (WHERE bod IN (5, 6, 7)) AS mv,
         count(*) FILTER (WHERE bod = 0) AS dco
  FROM ent JOIN range(10, 16) v(r) ON r = 10 OR r = region GROUP BY ALL
), d AS (SELECT year AS yoi, sex, entity, region, sum(cancer_death_count) AS deaths FROM death_counts GROUP BY ALL)
SELECT y.range::INT AS yoi, s.range::INT AS sex, e.entity, r.range::INT AS region, coalesce(n, 0)::BIGINT AS no_cases_included,
       round_even(100.0 * mv / n, 2) AS pct_mv, round_even(100.0 * dco / n, 2) AS pct_dco,
       coalesce(deaths, 0)::BIGINT AS cancer_death_count, coalesce(round_even(coalesce(deaths, 0) / n, 4), 0)::DOUBLE AS ratio_mi
FROM range(1990, 2023) y CROSS JOIN range(1, 3) s CROSS JOIN range(10, 16) r CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN c ON c.yoi = y.range AND c.sex = s.range AND c.region = r.range AND c.entity = e.entity
LEFT JOIN d ON d.yoi = y.range AND d.sex = s.range AND d.region = r.range AND d.entity = e.entity
WHERE r.range = 10 OR y.range >= 2000
"""

QUALITY_EXCLUSION_SQL = _QUALITY_RECORDS + """
, c AS (
  SELECT sex, period_5, entity, region, count(*) AS n,
         count(*) FILTER (WHERE excl_imp_total = 0) AS inc,
         count(*) FILTER (WHERE excl_imp_icd10conversion = 1) AS icd,
         count(*) FILTER (WHERE excl_imp_entitymissing = 1) AS ent,
         count(*) FILTER (WHERE excl_imp_benign = 1) AS ben,
         count(*) FILTER (WHERE excl_imp_duplicate = 1) AS dup
  FROM both_regions GROUP BY ALL
)
SELECT g.sex, g.period_5, g.entity, g.region, coalesce(c.n, 0)::BIGINT AS no_cases_original,
       coalesce(c.inc, 0)::BIGINT AS no_cases_included,
       round_even(100.0 * c.inc / nullif(c.n, 0), 2) AS pct_cases_included,
       round_even(100.0 * c.icd / nullif(c.n, 0), 2) AS pct_missing_icd10,
       round_even(100.0 * c.ent / nullif(c.n, 0), 2) AS pct_missing_entity,
       round_even(100.0 * c.ben / nullif(c.n, 0), 2) AS pct_benign_insitu,
       round_even(100.0 * c.dup / nullif(c.n, 0), 2) AS pct_multiple_primary
FROM grid g LEFT JOIN c USING (sex, period_5, entity, region)
"""

QUALITY_SURVIVAL_SQL = _QUALITY_RECORDS + """
, c AS (
  SELECT sex, period_5, entity, count(*) AS n,
         count(*) FILTER (WHERE excl_surv_total = 0) AS inc,
         count(*) FILTER (WHERE excl_surv_age = 1) AS age,
         count(*) FILTER (WHERE excl_surv_dco = 1) AS dco,
         count(*) FILTER (WHERE excl_surv_autopsy = 1) AS aut,
         count(*) FILTER (WHERE excl_surv_negativefou = 1) AS neg,
         count(*) FILTER (WHERE excluded_multiple = 1) AS mul,
         count(*) FILTER (WHERE entity_level_10 IS NULL OR entity_level_10 = 999) AS nr
  FROM ent GROUP BY ALL
)
SELECT g.sex, g.period_5, g.entity, coalesce(c.n, 0)::BIGINT AS cancer_record_count,
       coalesce(c.inc, 0)::BIGINT AS cancer_record_count_included,
       round_even(100.0 * c.inc / nullif(c.n, 0), 2) AS percentage_included,
       round_even(100.0 * c.age / nullif(c.n, 0), 2) AS percentage_excl_surv_age,
       round_even(100.0 * c.dco / nullif(c.n, 0), 2) AS percentage_excl_surv_dco,
       round_even(100.0 * c.aut / nullif(c.n, 0), 2) AS percentage_excl_surv_autopsy,
       round_even(100.0 * c.neg / nullif(c.n, 0), 2) AS percentage_excl_surv_negativefou,
       round_even(100.0 * c.mul / nullif(c.n, 0), 2) AS percentage_excl_surv_multiple,
       round_even(100.0 * c.nr / nullif(c.n, 0), 2) AS percentage_not_reported
FROM (SELECT DISTINCT sex, period_5, entity FROM grid) g LEFT JOIN c USING (sex, period_5, entity)
"""

DEATH_TOP_REGION_CHECK_SQL = """
WITH k AS (
  SELECT year, sex, agegroup, entity, region, sum(cancer_death_count) AS n
  FROM death_counts WHERE region BETWEEN 10 AND 15 GROUP BY ALL
), s AS (
  SELECT year, sex, agegroup, entity,
         coalesce(sum(n) FILTER (WHERE region = 10), 0)::BIGINT AS national,
         coalesce(sum(n) FILTER (WHERE region <> 10), 0)::BIGINT AS subregional
  FROM k GROUP BY ALL
)
SELECT * FROM s WHERE national <> subregional
"""

MORTALITY_INCIDENCE_TREND_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT record_id, yoi, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT record_id, yoi, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT record_id, yoi, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
), c AS (SELECT yoi AS year, entity, count(*) AS n FROM ent GROUP BY ALL),
d AS (SELECT year, entity, sum(cancer_death_count) AS dd FROM death_counts WHERE region = 10 GROUP BY ALL)
SELECT y.range::INT AS year, e.entity, coalesce(c.n, 0)::BIGINT AS no_cases_included,
       coalesce(d.dd, 0)::BIGINT AS cancer_death_count,
       coalesce(round_even(coalesce(d.dd, 0) / nullif(c.n, 0), 4), 0)::DOUBLE AS ratio_mi
FROM range(1990, 2023) y CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN c ON c.year = y.range AND c.entity = e.entity
LEFT JOIN d ON d.year = y.range AND d.entity = e.entity
"""


def deaths_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cancer deaths by sex, five-year period, entity and region."""
    return quality.deaths_by_period(load(spark, data_dir, "death_counts"), SETTINGS)


def quality_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """General incidence quality per sex, period, entity and region, written as
    imp_quality_general_statistics_dataset."""
    table = quality.general_quality(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "death_counts"),
        load(spark, data_dir, "entity_labels"), SETTINGS,
    )
    return written_table(spark, table, "imp_quality_general_statistics_dataset")


def quality_general_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """General incidence quality per sex, year of diagnosis, entity and region, to find the
    year in which the share of verified or death-certificate-only cases broke."""
    return quality.general_quality(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "death_counts"),
        load(spark, data_dir, "entity_labels"), SETTINGS, by=["yoi", "sex", "entity", "region"],
    )


# How many cases that count in incidence are lost to survival analysis, by year and region.
SURVIVAL_LOSS_BY_REGION_SQL = """
WITH ent AS (
  SELECT DISTINCT record_id, yoi, region, excl_surv_total, excl_surv_age, excl_surv_dco, excl_surv_autopsy,
         excl_surv_negativefou, excluded_multiple, unnest([entity_level_10, entity_level_20, entity_level_30]) AS entity
  FROM tumour_records WHERE excl_imp_total = 0
), c AS (
  SELECT yoi, r AS region, entity, count(*) AS n, count(*) FILTER (WHERE excl_surv_total = 0) AS inc,
         count(*) FILTER (WHERE excl_surv_age = 1) AS age, count(*) FILTER (WHERE excl_surv_dco = 1) AS dco,
         count(*) FILTER (WHERE excl_surv_autopsy = 1) AS aut, count(*) FILTER (WHERE excl_surv_negativefou = 1) AS neg,
         count(*) FILTER (WHERE excluded_multiple = 1) AS mul
  FROM ent JOIN range(10, 16) v(r) ON r = 10 OR r = region GROUP BY ALL
)
SELECT y.range::INT AS yoi, r.range::INT AS region, e.entity, coalesce(n, 0)::BIGINT AS cancer_record_count,
       coalesce(inc, 0)::BIGINT AS cancer_record_count_included, round_even(100.0 * inc / n, 2) AS percentage_included,
       round_even(100.0 * age / n, 2) AS percentage_excl_surv_age, round_even(100.0 * dco / n, 2) AS percentage_excl_surv_dco,
       round_even(100.0 * aut / n, 2) AS percentage_excl_surv_autopsy,
       round_even(100.0 * neg / n, 2) AS percentage_excl_surv_negativefou,
       round_even(100.0 * mul / n, 2) AS percentage_excl_surv_multiple
FROM range(1990, 2023) y CROSS JOIN range(10, 16) r CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN c ON c.yoi = y.range AND c.region = r.range AND c.entity = e.entity
WHERE r.range = 10 OR y.range >= 2000
"""


def survival_loss_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases counted in incidence that survival analysis loses, with the reasons, per year,
    region and entity."""
    table = quality.survival_quality(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS,
        by=["yoi", "region", "entity"], subset=F.col("excl_imp_total") == 0,
    )
    return table.drop("percentage_not_reported")


def quality_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence exclusion profile per sex, period, entity and region, written as
    imp_quality_exclusion_statistics_dataset."""
    table = quality.exclusion_quality(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS
    )
    return written_table(spark, table, "imp_quality_exclusion_statistics_dataset")


def quality_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival data quality per sex, period and entity, written as
    survival_quality_statistics_dataset."""
    table = quality.survival_quality(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS
    )
    return written_table(spark, table, "survival_quality_statistics_dataset")


def death_top_region_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death strata whose national count differs from the sum of the sub-regions."""
    return quality.death_top_region_check(load(spark, data_dir, "death_counts"), SETTINGS)


def mortality_incidence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National yearly deaths-to-cases ratio per entity."""
    return quality.mortality_incidence_trend(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "death_counts"),
        load(spark, data_dir, "entity_labels"), SETTINGS,
    )
