"""Jobs that sum up cancers for readers and planners: fact sheet, projection, incidence of
recent years once late cases are in, and the regional atlas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.jobs.common import SETTINGS, load, written_table
from epitables.jobs.counts import INCIDENCE_COUNTS_SQL
from epitables.jobs.prevalence import PREVALENCE_SQL, prevalence_counts
from epitables.jobs.rates import (
    INCIDENCE_RATE_SQL,
    MORTALITY_RATE_SQL,
    STANDARD_WEIGHTS,
    STANDARDISED_INCIDENCE_RATE_SQL,
    STANDARDISED_MORTALITY_RATE_SQL,
    incidence_rate,
    mortality_rate,
)
from epitables.jobs.survival import NET_SURVIVAL_PERIOD_APPROACH_SQL, STANDARDISED_GROUP, net_survival_period_approach
from epitables.operators import atlas, counts, delay, fact_sheet, projection, rates
from epitables.sources.tables import table_path

# Years whose incidence is carried into the future.
RECENT_YEARS = (2018, 2022)
# First years of the periods that the atlas shows.
ATLAS_PERIODS = (2003, 2008, 2013, 2018)

INCIDENCE_PROJECTION_SQL = f"""
WITH cases AS (
  SELECT sex, region, agegroup, entity, sum(cancer_record_count) AS n FROM ({INCIDENCE_COUNTS_SQL})
  WHERE yoi BETWEEN 2018 AND 2022 GROUP BY ALL
), people AS (
  SELECT sex, region, agegroup, sum(pop_midyear) AS p FROM population_midyear WHERE year BETWEEN 2018 AND 2022 GROUP BY ALL
), future AS (
  SELECT year, sex, region, least(age // 5 + 1, 18) AS agegroup, sum(pop_midyear) AS f FROM population_projection GROUP BY ALL
)
SELECT year, sex, region, entity, sum(f * n / p) AS projected_cases, sum(f) AS projected_population, sum(n) / 5 AS mean_recent_cases
FROM future JOIN people USING (sex, region, agegroup) JOIN cases USING (sex, region, agegroup) GROUP BY ALL
"""

ENTITY_FACT_SHEET_SQL = f"""
WITH i AS (FROM ({INCIDENCE_RATE_SQL}) WHERE region = 10), m AS (FROM ({MORTALITY_RATE_SQL}) WHERE region = 10),
ia AS (FROM ({STANDARDISED_INCIDENCE_RATE_SQL}) WHERE region = 10),
ma AS (FROM ({STANDARDISED_MORTALITY_RATE_SQL}) WHERE region = 10),
cases AS (
  SELECT entity, sex, sum(cancer_record_count) / 5 AS new_cases,
         100 * (1 - exp(-5 * sum(incidence) FILTER (WHERE agegroup <= 15) / 5 / 100000)) AS cumulative_risk
  FROM i WHERE year >= 2018 GROUP BY ALL
), trend AS (
  SELECT entity, sex, CASE WHEN min(incidence_adjusted) > 0
         THEN 100 * (exp(regr_slope(ln(nullif(incidence_adjusted, 0)), year)) - 1) END AS annual_change
  FROM ia WHERE year >= 2013 GROUP BY ALL
)
SELECT entity, sex, label, new_cases,
       (SELECT sum(cancer_death_count) / 5 FROM m WHERE m.entity = c.entity AND m.sex = c.sex AND year >= 2018) AS deaths,
       100 * new_cases / (SELECT nullif(new_cases, 0) FROM cases a WHERE a.entity = 990 AND a.sex = c.sex) AS share_of_all,
       (SELECT avg(incidence_adjusted) FROM ia WHERE ia.entity = c.entity AND ia.sex = c.sex AND year >= 2018) AS incidence_adjusted,
       (SELECT avg(mortality_adjusted) FROM ma WHERE ma.entity = c.entity AND ma.sex = c.sex AND year >= 2018) AS mortality_adjusted,
       cumulative_risk, annual_change, prevalent_patient_count AS prevalent_patients, cns AS net_survival_5
FROM cases c JOIN (SELECT DISTINCT entity, label FROM entity_labels) USING (entity) JOIN trend USING (entity, sex)
JOIN (FROM ({PREVALENCE_SQL}) WHERE region = 10 AND observation_year = 2022 AND full_years_since_entry = '0 - 999') USING (entity, sex)
JOIN (FROM ({NET_SURVIVAL_PERIOD_APPROACH_SQL}) WHERE agegroup_icss = 0 AND survival_years = 5) USING (entity, sex)
"""

DELAY_ADJUSTED_INCIDENCE_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, yoi, registered_at, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0 AND registered_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
), ent AS (
  SELECT yoi, registered_at, unnest(list_distinct([entity_level_10, entity_level_20, entity_level_30])) AS entity FROM rec
), upto AS (
  SELECT entity, yoi, k.range AS k, count(*) FILTER (WHERE registered_at < make_timestamptz(yoi + 1 + k.range, 10, 1, 0, 0, 0, 'UTC')) AS n
  FROM ent, range(0, 33) k GROUP BY ALL
), f AS (
  SELECT entity, b.k, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS f
  FROM upto a JOIN upto b USING (entity, yoi) WHERE b.k = a.k + 1 AND yoi BETWEEN 1990 AND 2022 - b.k GROUP BY ALL
), cells AS (
  SELECT y.range::INT AS yoi, e.entity, coalesce(n, 0) AS cancer_record_count,
         coalesce((SELECT product(f) FROM f WHERE f.entity = e.entity AND f.k > 2022 - y.range), 1) AS missing
  FROM range(1990, 2023) y CROSS JOIN (SELECT DISTINCT entity FROM entity_labels) e
  LEFT JOIN (SELECT yoi AS year, entity, n FROM upto WHERE k = 2022 - yoi) u ON u.year = y.range AND u.entity = e.entity
)
SELECT yoi, entity, cancer_record_count, cancer_record_count * missing AS adjusted_count, CASE WHEN cancer_record_count > 0 THEN 100 / missing END AS completeness
FROM cells
"""


def _atlas_sql(measure: str, rated: str, count: str) -> str:
    return f"""
SELECT '{measure}' AS measure, *, adjusted / nullif(national, 0) AS ratio,
       CASE WHEN adjusted + standard_error + national IS NULL THEN NULL WHEN adjusted - 1.96 * standard_error > national THEN 'above'
            WHEN adjusted + 1.96 * standard_error < national THEN 'below' ELSE 'same' END AS position
FROM (
  SELECT *, max(adjusted) FILTER (WHERE region = 10) OVER (PARTITION BY period, entity) AS national
  FROM (
    SELECT period, region, entity, sum(n)::BIGINT AS cases,
           CASE WHEN count(*) FILTER (WHERE p > 0 AND w > 0) = 36 THEN 100000 * sum(w * n / p) / sum(w) END AS adjusted,
           CASE WHEN count(*) FILTER (WHERE p > 0 AND w > 0) = 36 THEN 100000 * sqrt(sum(w * w * n / (p * p))) / sum(w) END AS standard_error
    FROM (
      SELECT 2003 + (year - 2003) // 5 * 5 AS period, region, entity, sex, agegroup, sum({count}) AS n,
             CASE WHEN count(pop_midyear) = 5 THEN sum(pop_midyear) END AS p
      FROM ({rated}) WHERE year >= 2003 GROUP BY ALL
    ) LEFT JOIN (
      SELECT sex, agegroup, CASE WHEN count(pop_midyear) = 5 THEN sum(pop_midyear) END AS w
      FROM population_midyear WHERE region = 10 AND year BETWEEN 2018 AND 2022 GROUP BY ALL
    ) USING (sex, agegroup) GROUP BY ALL
  )
)
"""


REGIONAL_CANCER_ATLAS_SQL = f"""
SELECT * EXCLUDE (national) FROM ({_atlas_sql("incidence", INCIDENCE_RATE_SQL, "cancer_record_count")})
UNION ALL SELECT * EXCLUDE (national) FROM ({_atlas_sql("mortality", MORTALITY_RATE_SQL, "cancer_death_count")})
"""


def incidence_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases in each projected year if recent incidence stays as it is.  A projection that
    doesn't fit the observed population stops the job."""
    future = spark.read.parquet(table_path(data_dir, "population_projection"))
    records, population, labels = (load(spark, data_dir, name) for name in ("tumour_records", "population_midyear", "entity_labels"))
    projection.assert_projection_fits(future, population)
    future = future.where(F.col("sex").isin(list(SETTINGS.sexes)) & F.col("region").isin(list(SETTINGS.regions)))
    return projection.projected_cases(counts.incidence_counts(spark, records, labels, SETTINGS), population, future, RECENT_YEARS)


def entity_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """National figures of every cancer entity by sex: cases, deaths, rates, risk, trend,
    living patients and survival."""
    national = F.col("region") == SETTINGS.top_region
    # Each table is small and read several times.
    incidence = written_table(spark, incidence_rate(spark, data_dir).where(national), "national_incidence")
    mortality = written_table(spark, mortality_rate(spark, data_dir).where(national), "national_mortality")
    by = ["year", "sex", "entity"]
    adjusted = [
        rates.standardised_rate(table, STANDARD_WEIGHTS, name, f"{name}_adjusted").select(*by, f"{name}_adjusted")
        for table, name in ((incidence, "incidence"), (mortality, "mortality"))
    ]
    living = prevalence_counts(spark, data_dir).where(
        national & (F.col("observation_year") == SETTINGS.last_year_incidence) & (F.col("full_years_since_entry") == "0 - 999")
    )
    survival = net_survival_period_approach(spark, data_dir).where((F.col("agegroup_icss") == STANDARDISED_GROUP) & (F.col("survival_years") == 5))
    return fact_sheet.fact_sheet(
        incidence, mortality, adjusted[0].join(adjusted[1], by, "left"),
        living.select("entity", "sex", F.col("prevalent_patient_count").alias("prevalent_patients")),
        survival.select("entity", "sex", F.col("cns").alias("net_survival_5")),
        load(spark, data_dir, "entity_labels"), SETTINGS.last_year_incidence,
    )


def delay_adjusted_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered cases per year and entity, and how many they will be once late ones are in."""
    return delay.delay_adjusted_counts(spark, load(spark, data_dir, "tumour_records"), load(spark, data_dir, "entity_labels"), SETTINGS)


def regional_cancer_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence and mortality of every region, adjusted for age and sex, beside the national rates."""
    weights = atlas.standard_population(load(spark, data_dir, "population_midyear"), max(ATLAS_PERIODS), SETTINGS)
    measures = {"incidence": (incidence_rate, "cancer_record_count"), "mortality": (mortality_rate, "cancer_death_count")}
    tables = [
        atlas.regional_rates(rates_of(spark, data_dir), count, weights, ATLAS_PERIODS, SETTINGS).select(F.lit(name).alias("measure"), "*")
        for name, (rates_of, count) in measures.items()
    ]
    return tables[0].unionByName(tables[1])
