import math

import pytest
from pyspark.sql import functions as F

from epitables.jobs import outlook as jobs
from epitables.jobs import prevalence as prevalence_jobs
from epitables.operators import projection
from epitables.operators.fact_sheet import cumulative_risk, log_linear_change
from epitables.operators.validate import ValidationError
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

CASES = [
    (jobs.incidence_projection, jobs.INCIDENCE_PROJECTION_SQL, ["year", "sex", "region", "entity"]),
    (jobs.entity_fact_sheet, jobs.ENTITY_FACT_SHEET_SQL, ["entity", "sex"]),
    (prevalence_jobs.childhood_cancer_survivors, prevalence_jobs.CHILDHOOD_CANCER_SURVIVORS_SQL, ["sex", "agegroup", "entity", "observation_year"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, job, sql, keys):
    assert_frames_equal(spark_rows(job(spark, sf001), keys), duck_rows(duck001, sql, keys), keys)


def test_trend_and_risk_by_hand(spark):
    rates = [("grows", y, 50 * 1.02**y) for y in range(10)] + [("zero", y, 0.0 if y == 4 else 5.0) for y in range(10)]
    rates += [("short", y, 5.0) for y in range(9)] + [("missing", y, None if y == 1 else 5.0) for y in range(10)]
    table = spark.createDataFrame(rates, "name string, year int, rate double")
    got = {r.name: r.change for r in table.groupBy("name").agg(log_linear_change(F.col("rate"), F.col("year"), 10).alias("change")).collect()}
    assert got == {"grows": pytest.approx(2.0), "zero": None, "short": None, "missing": None}
    # 15 groups at 200 cases per 100,000: 5 * 3000 / 100,000 = 0.15 expected cases.
    assert spark.range(1).select(cumulative_risk(F.lit(3000.0))).first()[0] == pytest.approx(100 * (1 - math.exp(-0.15)))


@pytest.fixture
def tables(spark):
    """Two age groups of 1,000 and 500 people a year with 10 and 20 cases, made up for the test."""
    counts = spark.createDataFrame([(y, 1, 10, a, 990, 10 * a) for y in (2021, 2022) for a in (1, 2)],
                                   "yoi int, sex int, region int, agegroup int, entity int, cancer_record_count long")
    population = spark.createDataFrame([(y, 1, 10, a, 1000.0 / a) for y in (2021, 2022) for a in (1, 2)],
                                       "year int, sex int, region int, agegroup int, pop_midyear double")
    future = spark.createDataFrame([(2023, 1, age, 10, 300.0) for age in range(10)], "year int, sex int, age int, region int, pop_midyear double")
    return counts, population, future


def test_projection_follows_population(tables):
    counts, population, future = tables
    projection.assert_projection_fits(future, population)
    once = projection.projected_cases(counts, population, future, (2021, 2022)).first()
    assert (once.projected_cases, once.projected_population, once.mean_recent_cases) == (pytest.approx(15 + 60), 3000.0, 30.0)
    twice = projection.projected_cases(counts, population, future.withColumn("pop_midyear", F.col("pop_midyear") * 2), (2021, 2022)).first()
    assert twice.projected_cases == pytest.approx(150)
    missing = projection.projected_cases(counts, population.where("agegroup = 1"), future, (2021, 2022)).first()
    assert missing.projected_cases is None


def test_a_bad_projection_stops_the_job(tables):
    _, population, future = tables
    for bad in (future.withColumn("year", F.col("year") + 1), future.withColumn("note", F.lit("x")), future.drop("sex")):
        with pytest.raises(ValidationError):
            projection.assert_projection_fits(bad, population)
