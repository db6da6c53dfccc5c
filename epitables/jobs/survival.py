"""Survival jobs: cohort, expected survival and the release net-survival tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.jobs.common import PREVIOUS_RELEASE_CUTOFF, SETTINGS, load, work_folder
from epitables.operators import compare, strata, survival
from epitables.operators.records import as_of
from epitables.plans.survival import (
    AGE_GROUPS,
    HORIZONS,
    LIFE_TABLE_LAST_YEAR,
    estimates_by_age,
    estimates_by_width,
    patients_by_period,
    standard_weights,
)
from epitables.sources import fs

SURVIVAL_COHORT_SQL = """
SELECT DISTINCT record_id, subject_id, sex, yoi, (yoi - yob)::INT AS age, entity_level_30, agegroup_icss, weights_icss,
       (exit_date - diagnosis_date)::INT AS follow_up_days, vit_sta = 2 AS dead
FROM tumour_records
WHERE excl_surv_total = 0 AND exit_date IS NOT NULL AND exit_date > diagnosis_date
"""

EXPECTED_SURVIVAL_SQL = """
WITH p AS (
  SELECT DISTINCT record_id, sex, yoi, yoi - yob AS age FROM tumour_records
  WHERE excl_surv_total = 0 AND exit_date IS NOT NULL AND exit_date > diagnosis_date AND yob IS NOT NULL
), y AS (
  SELECT p.record_id, j.range::INT AS j, l.survival_probability AS q
  FROM p CROSS JOIN range(0, 5) j
  LEFT JOIN life_table l ON l.sex = p.sex AND l.year = least(p.yoi + j.range, 2023) AND l.age = least(p.age + j.range, 99)
)
SELECT record_id, j, CASE WHEN count(*) FILTER (WHERE q IS NULL) OVER w = 0
       THEN product(q) OVER w END AS expected_survival
FROM y WINDOW w AS (PARTITION BY record_id ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _by_age(records: DataFrame, life_table: DataFrame, width: int) -> DataFrame:
    return estimates_by_age(patients_by_period(records, width, SETTINGS), life_table)


# Follow-up that the period approach uses: after the first date, up to the second.
LATEST_FOLLOW_UP = ("2018-01-01", "2022-12-31")
# International standard weights of the five age groups of cancer patients.
STANDARD_PATIENTS = {1: 0.07, 2: 0.12, 3: 0.23, 4: 0.29, 5: 0.29}
STANDARDISED_GROUP = 0

# Every patient's years at risk, one after the other, with the background that led there.
NET_SURVIVAL_PERIOD_APPROACH_SQL = """
WITH p AS (
  SELECT DISTINCT record_id, sex, yoi, yoi - yob AS age, agegroup_icss, vit_sta, diagnosis_date, exit_date,
         entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records
  WHERE excl_surv_total = 0 AND exit_date > diagnosis_date AND yob IS NOT NULL AND agegroup_icss IS NOT NULL
), y AS (
  SELECT p.*, j.range AS j, -ln(nullif(l.survival_probability, 0)) AS e,
         greatest(j.range, (DATE '2018-01-01' - diagnosis_date) / 365.25) AS t0,
         least(j.range + 1, (least(exit_date, DATE '2022-12-31') - diagnosis_date) / 365.25) AS t1,
         vit_sta = 2 AND exit_date <= DATE '2022-12-31' AND (exit_date - diagnosis_date) / 365.25 <= j.range + 1 AS died
  FROM p CROSS JOIN range(0, 10) j
  LEFT JOIN life_table l ON l.sex = p.sex AND l.year = least(yoi + j.range, 2023) AND l.age = least(p.age + j.range, 99)
), w AS (
  SELECT *, exp(sum(e) OVER upto - e / 2) AS w, count(*) FILTER (WHERE e IS NULL) OVER upto AS gaps
  FROM y WINDOW upto AS (PARTITION BY record_id ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ent AS (
  SELECT * FROM (SELECT w.*, unnest(list_distinct([entity_level_10, entity_level_20, entity_level_30])) AS entity FROM w)
  WHERE entity IS NOT NULL AND gaps = 0 AND t1 > t0
), h AS (
  SELECT sex, entity, agegroup_icss, j, (sum(w * died::INT) - sum(w * e * (t1 - t0))) / sum(w * (t1 - t0)) AS h
  FROM ent GROUP BY ALL
), c AS (
  SELECT sex, entity, agegroup_icss, years AS survival_years, CASE WHEN count(*) = max(years) THEN exp(-sum(h)) END AS cns
  FROM h, (VALUES (5), (10)) n(years) WHERE j < years GROUP BY ALL
), grid AS (
  SELECT s.range::INT AS sex, e.entity, a.range::INT AS agegroup_icss, years::INT AS survival_years, c.cns
  FROM range(1, 3) s CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e CROSS JOIN range(1, 6) a
  CROSS JOIN (VALUES (5), (10)) n(years)
  LEFT JOIN c ON c.sex = s.range AND c.entity = e.entity AND c.agegroup_icss = a.range AND c.survival_years = years
)
SELECT * FROM grid
UNION ALL
SELECT sex, entity, 0, survival_years,
       CASE WHEN count(cns) = 5 THEN sum(cns * [0.07, 0.12, 0.23, 0.29, 0.29][agegroup_icss]) END
FROM grid GROUP BY ALL
"""


def survival_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records usable for survival with follow-up days and the death indicator."""
    return survival.survival_cohort(load(spark, data_dir, "tumour_records"))


def expected_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected survival of each survival patient over the first five years."""
    cohort = survival.survival_cohort(load(spark, data_dir, "tumour_records"))
    return survival.expected_survival(cohort, load(spark, data_dir, "life_table"), 5, LIFE_TABLE_LAST_YEAR)


def net_survival_tables_from(records: DataFrame, life_table: DataFrame) -> DataFrame:
    """The eight survival tables stacked: 5- and 10-year net survival, by five- or
    ten-year diagnosis period, age-specific and age-standardised."""
    parts = []
    spark = records.sparkSession
    for width, (by_age, weights) in estimates_by_width(spark, records, life_table, SETTINGS, work_folder(spark, "survival")).items():
        for horizon in HORIZONS:
            at = by_age.where(F.col("year_since_diagnosis") == horizon)
            parts.append(at.select(
                F.lit(f"survival_{horizon}_years_by_age_period_{width}").alias("table_name"),
                "sex", "entity", "period", "agegroup_icss", "year_since_diagnosis", "n_patients", "cns",
            ))
            std = survival.standardise(by_age, weights, ["sex", "entity", "period"]).where(
                F.col("year_since_diagnosis") == horizon
            )
            parts.append(std.select(
                F.lit(f"survival_{horizon}_years_standardised_period_{width}").alias("table_name"),
                "sex", "entity", "period", F.lit(None).cast("int").alias("agegroup_icss"), "year_since_diagnosis",
                "n_patients", F.col("cns_standardised").alias("cns"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_survival_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-specific cumulative net survival at 5 and 10 years by sex, entity and
    five-year diagnosis period, with its standard error."""
    records, lt = load(spark, data_dir, "tumour_records"), load(spark, data_dir, "life_table")
    out = _by_age(records, lt, 5).where(F.col("year_since_diagnosis").isin(*HORIZONS))
    return out.withColumnRenamed("period", "period_5")


def net_survival_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-standardised cumulative net survival at 5 and 10 years by sex, entity and
    five-year diagnosis period, weighting the standard age groups."""
    records, lt = load(spark, data_dir, "tumour_records"), load(spark, data_dir, "life_table")
    by_age = _by_age(records, lt, 5)
    std = survival.standardise(by_age, standard_weights(patients_by_period(records, 5, SETTINGS)), ["sex", "entity", "period"])
    return std.where(F.col("year_since_diagnosis").isin(*HORIZONS)).withColumnRenamed("period", "period_5")


def net_survival_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight release survival tables, stacked under table_name."""
    return net_survival_tables_from(load(spark, data_dir, "tumour_records"), load(spark, data_dir, "life_table"))


SURVIVAL_SPEC = compare.TableSpec(
    ("table_name", "sex", "entity", "period", "agegroup_icss", "year_since_diagnosis"),
    (compare.Measure("cns", compare.SURVIVAL_DIFF),),
)


def compare_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net survival of the current against the previous release: difference in
    cumulative net survival per table and stratum (no test)."""
    records, lt = load(spark, data_dir, "tumour_records"), load(spark, data_dir, "life_table")
    new = net_survival_tables_from(records, lt)
    old = net_survival_tables_from(as_of(records, PREVIOUS_RELEASE_CUTOFF), lt)
    return compare.compare_table(new, old, SURVIVAL_SPEC)


def net_survival_period_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and ten-year net survival from the follow-up of the latest five years only, by
    sex, entity and age group, and standardised over age (age group 0).

    How many patients leave early because the life table lacks one of their years is written
    to `patients_without_background` in the job's work folder."""
    life_table, keys = load(spark, data_dir, "life_table"), ["sex", "entity", "agegroup_icss"]
    cohort = survival.survival_cohort(load(spark, data_dir, "tumour_records"), ["diagnosis_date", "entity_level_10", "entity_level_20"])
    seen = survival.in_calendar_window(cohort, *LATEST_FOLLOW_UP)
    years = max(HORIZONS)
    missing = survival.patients_without_background(seen, life_table, years, LIFE_TABLE_LAST_YEAR)
    missing.write.parquet(fs.join(work_folder(spark, "survival"), "patients_without_background"))

    patients = seen.withColumn("entity", F.explode(strata.entity_array(SETTINGS.entity_level_columns)))
    found = survival.net_survival_at(survival.interval_hazards(patients, life_table, keys, years, LIFE_TABLE_LAST_YEAR), keys, HORIZONS)
    levels = {"sex": SETTINGS.sexes, "agegroup_icss": AGE_GROUPS, "survival_years": HORIZONS}
    grid = strata.level_grid(spark, levels, base=strata.entity_dimension(load(spark, data_dir, "entity_labels")))
    by_age = grid.join(found, [*keys, "survival_years"], "left")

    weight = F.element_at(F.create_map(*[F.lit(x) for pair in STANDARD_PATIENTS.items() for x in pair]), F.col("agegroup_icss"))
    whole = F.when(F.count("cns") == len(STANDARD_PATIENTS), F.sum(F.col("cns") * weight))
    standardised = by_age.groupBy("sex", "entity", "survival_years").agg(whole.alias("cns"))
    standardised = standardised.withColumn("agegroup_icss", F.lit(STANDARDISED_GROUP))
    return by_age.unionByName(standardised).select(*keys, "survival_years", "cns")
