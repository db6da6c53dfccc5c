"""Incidence count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.functions.columns import count_if, utc_instant
from epitables.jobs.common import PREVIOUS_RELEASE_CUTOFF, SETTINGS, load, written_table
from epitables.operators import counts, strata

# Included distinct records per yoi, sex, region, agegroup and entity on the full
# grid; region 10 is the whole country; sub-region rows before 2000 are absent.
INCIDENCE_COUNTS_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT record_id, yoi, sex, region, agegroup, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT record_id, yoi, sex, region, agegroup, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT record_id, yoi, sex, region, agegroup, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
), cnt AS (
  SELECT yoi, sex, region, agegroup, entity, count(*) AS n FROM ent
  WHERE region BETWEEN 11 AND 15 GROUP BY yoi, sex, region, agegroup, entity
  UNION ALL
  SELECT yoi, sex, 10, agegroup, entity, count(*) FROM ent GROUP BY yoi, sex, agegroup, entity
), grid AS (
  SELECT y.range::INT AS yoi, s.range::INT AS sex, r.range::INT AS region, a.range::INT AS agegroup, e.entity
  FROM range(1990, 2023) y, range(1, 3) s, range(10, 16) r, range(1, 19) a,
       (SELECT DISTINCT entity FROM entity_labels) e
  WHERE r.range = 10 OR y.range >= 2000
)
SELECT g.yoi, g.sex, g.region, g.agegroup, g.entity, coalesce(c.n, 0)::BIGINT AS cancer_record_count
FROM grid g LEFT JOIN cnt c USING (yoi, sex, region, agegroup, entity)
"""

COUNT_TOTAL_SQL = """
SELECT count(DISTINCT record_id)::BIGINT AS cancer_record_count FROM tumour_records WHERE excl_imp_total = 0
"""

_ENTITY_ROWS = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, bod, registered_at,
         entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT rec.*, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT rec.*, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT rec.*, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
)
"""

COUNT_BY_ENTITY_SQL = _ENTITY_ROWS + """
SELECT e.entity, count(ent.record_id)::BIGINT AS cancer_record_count
FROM (SELECT DISTINCT entity FROM entity_labels) e LEFT JOIN ent USING (entity)
GROUP BY e.entity
"""

COUNT_SELECTED_ENTITIES_SQL = _ENTITY_ROWS + """
SELECT y.range::INT AS yoi, e.entity, count(ent.record_id)::BIGINT AS cancer_record_count
FROM range(1990, 2023) y
CROSS JOIN (SELECT DISTINCT entity FROM entity_labels WHERE entity IN (170, 550, 990)) e
LEFT JOIN ent ON ent.yoi = y.range AND ent.entity = e.entity
GROUP BY y.range, e.entity
"""

COUNT_CUSTOM_GRID_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup FROM tumour_records WHERE excl_imp_total = 0
), grid AS (
  SELECT DISTINCT year AS yoi, sex, region, agegroup FROM population_midyear WHERE year BETWEEN 2010 AND 2022
)
SELECT g.yoi, g.sex, g.region, g.agegroup, count(rec.record_id)::BIGINT AS cancer_record_count
FROM grid g LEFT JOIN rec USING (yoi, sex, region, agegroup)
GROUP BY g.yoi, g.sex, g.region, g.agegroup
"""

COUNT_REGION_TOTAL_SQL = """
WITH rec AS (SELECT DISTINCT record_id, region FROM tumour_records WHERE excl_imp_total = 0)
SELECT r.range::INT AS region,
       (CASE WHEN r.range = 10 THEN (SELECT count(*) FROM rec)
             ELSE (SELECT count(*) FROM rec WHERE rec.region = r.range) END)::BIGINT AS cancer_record_count
FROM range(10, 16) r
"""

COUNT_NATIONAL_ONLY_SQL = _ENTITY_ROWS + """
, cnt AS (SELECT yoi, sex, agegroup, entity, count(*) AS n FROM ent GROUP BY yoi, sex, agegroup, entity)
SELECT y.range::INT AS yoi, s.range::INT AS sex, 10 AS region, a.range::INT AS agegroup, e.entity,
       coalesce(c.n, 0)::BIGINT AS cancer_record_count
FROM range(1990, 2023) y, range(1, 3) s, range(1, 19) a, (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN cnt c ON c.yoi = y.range AND c.sex = s.range AND c.agegroup = a.range AND c.entity = e.entity
"""

NATIONAL_INCIDENCE_SERIES_SQL = _ENTITY_ROWS + """
SELECT y.range::INT AS yoi, e.entity, count(ent.record_id)::BIGINT AS cancer_record_count
FROM range(1990, 2023) y CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN ent ON ent.yoi = y.range AND ent.entity = e.entity
GROUP BY y.range, e.entity
"""

COUNT_VERIFIED_CASES_SQL = INCIDENCE_COUNTS_SQL.replace(
    "FROM tumour_records WHERE excl_imp_total = 0", "FROM tumour_records WHERE excl_imp_total = 0 AND bod IN (5, 6, 7)"
)

LATE_REGISTRATIONS_BY_YEAR_SQL = _ENTITY_ROWS + """
SELECT y.range::INT AS yoi, e.entity,
       count(ent.record_id) FILTER (WHERE ent.registered_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00')::BIGINT AS n_late,
       count(ent.record_id)::BIGINT AS n_all
FROM range(1990, 2023) y CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
LEFT JOIN ent ON ent.yoi = y.range AND ent.entity = e.entity
GROUP BY y.range, e.entity
"""


def incidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included tumour records per yoi, sex, region, agegroup and entity with national
    totals and explicit zeros: the release incidence table, written as
    cancer_record_count_dataset."""
    table = counts.incidence_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS
    )
    return written_table(spark, table, "cancer_record_count_dataset")


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct included tumour records."""
    return counts.total_count(load(spark, data_dir, "tumour_records"), SETTINGS)


def count_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included records per entity at every level of the hierarchy, zeros included."""
    grid = strata.entity_dimension(load(spark, data_dir, "entity_labels"))
    return counts.count_records(load(spark, data_dir, "tumour_records"), ["entity"], grid, SETTINGS)


def count_selected_entities(spark: SparkSession, data_dir: str, entities=(170, 550, 990)) -> DataFrame:
    """Included records per year for a caller's entities from several levels; only
    those entities are returned."""
    base = strata.entity_dimension(load(spark, data_dir, "entity_labels"), entities)
    grid = strata.level_grid(spark, {"yoi": strata.year_range(*SETTINGS.incidence_years)}, base=base)
    return counts.count_records(load(spark, data_dir, "tumour_records"), ["yoi", "entity"], grid, SETTINGS)


def count_custom_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included records on the caller's table of wanted strata (here the population
    cells of 2010-2022), regions matched literally."""
    pop = load(spark, data_dir, "population_midyear")
    grid = (
        pop.where(F.col("year").between(2010, SETTINGS.last_year_incidence))
        .select(F.col("year").alias("yoi"), "sex", "region", "agegroup")
        .dropDuplicates()
    )
    by = ["yoi", "sex", "region", "agegroup"]
    return counts.count_records(load(spark, data_dir, "tumour_records"), by, grid, SETTINGS, national_total=False)


def count_region_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included records per region; the top region is the whole country."""
    grid = strata.level_grid(spark, {"region": SETTINGS.regions})
    return counts.count_records(load(spark, data_dir, "tumour_records"), ["region"], grid, SETTINGS)


def count_national_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence for a participant without sub-regions: every record is national."""
    settings = SETTINGS.with_(has_sub_regions=False)
    grid = counts.incidence_grid(spark, load(spark, data_dir, "entity_labels"), settings)
    by = ["yoi", "sex", "region", "agegroup", "entity"]
    return counts.count_records(load(spark, data_dir, "tumour_records"), by, grid, settings)


def national_incidence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly national included records per entity, any region, sex or age."""
    grid = strata.level_grid(
        spark,
        {"yoi": strata.year_range(*SETTINGS.incidence_years)},
        base=strata.entity_dimension(load(spark, data_dir, "entity_labels")),
    )
    return counts.count_records(load(spark, data_dir, "tumour_records"), ["yoi", "entity"], grid, SETTINGS)


def count_verified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microscopically verified included records on the full incidence grid; strata
    emptied by the condition stay as zeros."""
    cond = F.col("bod").isin(list(SETTINGS.bod_verified))
    return counts.incidence_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS,
        condition=cond, condition_columns=["bod"],
    )


def late_registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included records registered at or after the previous release's cut-off, and all
    included records, per yoi and entity."""
    records = load(spark, data_dir, "tumour_records")
    df = counts.prepare_records(records, ["yoi", "entity"], SETTINGS, extra=["registered_at"])
    cutoff = utc_instant(PREVIOUS_RELEASE_CUTOFF)
    agg = df.groupBy("yoi", "entity").agg(
        count_if(F.col("registered_at") >= cutoff).alias("n_late"), F.count(F.lit(1)).alias("n_all")
    )
    grid = strata.level_grid(
        spark,
        {"yoi": strata.year_range(*SETTINGS.incidence_years)},
        base=strata.entity_dimension(load(spark, data_dir, "entity_labels")),
    )
    return strata.zero_fill(grid, agg, ["yoi", "entity"], {"n_late": 0, "n_all": 0}).select(
        "yoi", "entity", "n_late", "n_all"
    )
