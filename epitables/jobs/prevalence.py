"""Prevalence jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.jobs.common import SETTINGS, load, written_table
from epitables.operators import prevalence

_FOLLOW_UP = """
WITH rec AS (
  SELECT DISTINCT record_id, subject_id, yoi, sex, region, yob, exit_year, vit_sta,
         entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), ent AS (
  SELECT rec.*, entity_level_10 AS entity FROM rec WHERE entity_level_10 IS NOT NULL
  UNION SELECT rec.*, entity_level_20 FROM rec WHERE entity_level_20 IS NOT NULL
  UNION SELECT rec.*, entity_level_30 FROM rec WHERE entity_level_30 IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, entity ORDER BY yoi, record_id) AS rn FROM ent
), fu AS (
  SELECT subject_id, entity, record_id, yoi AS entry_year,
         CASE WHEN vit_sta = 1 AND exit_year = 2022 THEN exit_year + 1 ELSE exit_year END AS exit_year,
         sex, region, yob
  FROM ranked WHERE rn = 1
), win AS (
  SELECT * FROM (VALUES (1, '0 - 0'), (3, '0 - 2'), (5, '0 - 4'), (10, '0 - 9'), (1000, '0 - 999')) t(w, label)
)
"""

FOLLOW_UP_PER_SUBJECT_SQL = _FOLLOW_UP + """
SELECT subject_id, entity, record_id, entry_year, exit_year, sex, region, yob FROM fu
"""

PREVALENCE_SQL = _FOLLOW_UP + """
, hits AS (
  SELECT fu.sex, fu.region, fu.entity, o.range::INT AS observation_year, win.label
  FROM fu JOIN range(2003, 2023) o ON fu.entry_year <= o.range AND o.range < fu.exit_year
  JOIN win ON o.range - fu.entry_year < win.w
), both_regions AS (
  SELECT sex, 10 AS region, entity, observation_year, label FROM hits
  UNION ALL SELECT * FROM hits WHERE region BETWEEN 11 AND 15
), c AS (SELECT sex, region, entity, observation_year, label, count(*) AS n FROM both_regions GROUP BY ALL)
SELECT s.range::INT AS sex, r.range::INT AS region, e.entity, o.range::INT AS observation_year,
       win.label AS full_years_since_entry, coalesce(c.n, 0)::BIGINT AS prevalent_patient_count
FROM range(1, 3) s, range(10, 16) r, (SELECT DISTINCT entity FROM entity_labels) e, range(2003, 2023) o, win
LEFT JOIN c ON c.sex = s.range AND c.region = r.range AND c.entity = e.entity
  AND c.observation_year = o.range AND c.label = win.label
WHERE r.range = 10 OR o.range >= 2010
"""

PREVALENCE_BY_AGE_SQL = _FOLLOW_UP + """
, hits AS (
  SELECT fu.sex, fu.region, least(floor((o.range - fu.yob) / 5) + 1, 18)::INT AS agegroup, fu.entity,
         o.range::INT AS observation_year, win.label
  FROM fu JOIN range(2003, 2023) o ON fu.entry_year <= o.range AND o.range < fu.exit_year
  JOIN win ON o.range - fu.entry_year < win.w
  WHERE fu.yob IS NOT NULL
), both_regions AS (
  SELECT sex, 10 AS region, agegroup, entity, observation_year, label FROM hits
  UNION ALL SELECT * FROM hits WHERE region BETWEEN 11 AND 15
), c AS (
  SELECT sex, region, agegroup, entity, observation_year, label, count(*) AS n FROM both_regions
  WHERE agegroup >= 1 GROUP BY ALL
)
SELECT s.range::INT AS sex, r.range::INT AS region, a.range::INT AS agegroup, e.entity,
       o.range::INT AS observation_year, win.label AS full_years_since_entry,
       coalesce(c.n, 0)::BIGINT AS prevalent_patient_count
FROM range(1, 3) s, range(10, 16) r, range(1, 19) a, (SELECT DISTINCT entity FROM entity_labels) e,
     range(2003, 2023) o, win
LEFT JOIN c ON c.sex = s.range AND c.region = r.range AND c.agegroup = a.range AND c.entity = e.entity
  AND c.observation_year = o.range AND c.label = win.label
WHERE r.range = 10 OR o.range >= 2010
"""

PREVALENCE_CHOSEN_YEARS_SQL = _FOLLOW_UP + """
, obs AS (SELECT unnest([1995, 2010, 2022]) AS y)
, c AS (
  SELECT fu.entity, obs.y, win.label, count(*) AS n
  FROM fu JOIN obs ON fu.entry_year <= obs.y AND obs.y < fu.exit_year JOIN win ON obs.y - fu.entry_year < win.w
  GROUP BY ALL
)
SELECT e.entity, obs.y::INT AS observation_year, win.label AS full_years_since_entry,
       coalesce(c.n, 0)::BIGINT AS prevalent_patient_count
FROM (SELECT DISTINCT entity FROM entity_labels) e, obs, win
LEFT JOIN c ON c.entity = e.entity AND c.y = obs.y AND c.label = win.label
"""

PREVALENCE_LATEST_DIAGNOSIS_SQL = _FOLLOW_UP + """
, latest AS (
  SELECT ent.subject_id, ent.entity, o.range::INT AS y, max(ent.yoi) AS entry
  FROM ent JOIN range(2003, 2023) o ON ent.yoi <= o.range GROUP BY ALL
), c AS (
  SELECT l.entity, l.y, win.label, count(*) AS n
  FROM latest l JOIN fu ON fu.subject_id = l.subject_id AND fu.entity = l.entity
  JOIN win ON l.y - l.entry < win.w
  WHERE l.y < fu.exit_year
  GROUP BY ALL
)
SELECT e.entity, o.range::INT AS observation_year, win.label AS full_years_since_entry,
       coalesce(c.n, 0)::BIGINT AS prevalent_patient_count
FROM (SELECT DISTINCT entity FROM entity_labels) e, range(2003, 2023) o, win
LEFT JOIN c ON c.entity = e.entity AND c.y = o.range AND c.label = win.label
"""


def follow_up_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """One follow-up interval per subject and entity from the earliest included diagnosis."""
    return prevalence.follow_up_per_subject(load(spark, data_dir, "tumour_records"), SETTINGS)


def prevalence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People alive at each year end by sex, region, entity and years since diagnosis."""
    return prevalence.prevalent_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS
    )


def prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release prevalence table, by attained age group, written as
    prevalent_patient_count_dataset."""
    table = prevalence.prevalent_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS,
        by_age=True,
    )
    return written_table(spark, table, "prevalent_patient_count_dataset")


def prevalence_chosen_years(spark: SparkSession, data_dir: str, years=(1995, 2010, 2022)) -> DataFrame:
    """National prevalence for the caller's observation years."""
    return prevalence.prevalent_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS,
        by=(), observation_years=years,
    )


def prevalence_latest_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """National prevalence counted from each person's latest diagnosis up to the year."""
    return prevalence.prevalent_counts_latest_diagnosis(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS
    )


# Age at diagnosis up to which a cancer is one of childhood.
CHILDHOOD_ENDS = 14
# All sites, lymphoid and haematopoietic tissue, and the brain and central nervous system.
CHILDHOOD_ENTITIES = (990, 560, 210)

CHILDHOOD_CANCER_SURVIVORS_SQL = """
WITH ent AS (
  SELECT DISTINCT subject_id, yoi, record_id, sex, yob, exit_year, vit_sta,
         unnest([entity_level_10, entity_level_20, entity_level_30]) AS entity
  FROM tumour_records WHERE excl_imp_total = 0 AND yoi - yob BETWEEN 0 AND 14
), first AS (
  SELECT *, exit_year + (vit_sta = 1 AND exit_year = 2022)::INT AS until FROM ent WHERE entity IN (990, 560, 210)
  QUALIFY row_number() OVER (PARTITION BY subject_id, entity ORDER BY yoi, record_id) = 1
)
SELECT s.range::INT AS sex, a.range::INT AS agegroup, e::INT AS entity, y.range::INT AS observation_year,
       count(subject_id)::BIGINT AS prevalent_patient_count
FROM range(1, 3) s CROSS JOIN range(1, 19) a CROSS JOIN (VALUES (990), (560), (210)) v(e) CROSS JOIN range(2003, 2023) y
LEFT JOIN first f ON f.sex = s.range AND f.entity = e AND f.yoi <= y.range AND y.range < until
                 AND least((y.range - yob) // 5 + 1, 18) = a.range
GROUP BY ALL
"""


def childhood_cancer_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """People alive at each year end who had cancer as a child, by sex and the age they have
    reached."""
    any_time = SETTINGS.with_(prevalence_windows=SETTINGS.prevalence_windows[-1:])
    table = prevalence.prevalent_counts(
        spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), any_time,
        by=("sex",), by_age=True, subset=(F.col("yoi") - F.col("yob")).between(0, CHILDHOOD_ENDS), entities=CHILDHOOD_ENTITIES,
    )
    return table.drop(prevalence.WINDOW_LABEL)
