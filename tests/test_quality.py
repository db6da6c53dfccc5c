import pytest
from pyspark.sql import functions as F

from epitables.jobs import quality as jobs
from epitables.operators import quality
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

CASES = [
    ("deaths_by_period", jobs.DEATHS_BY_PERIOD_SQL, ["sex", "period_5", "entity", "region"]),
    ("quality_general", jobs.QUALITY_GENERAL_SQL, ["sex", "period_5", "entity", "region"]),
    ("quality_exclusion", jobs.QUALITY_EXCLUSION_SQL, ["sex", "period_5", "entity", "region"]),
    ("quality_survival", jobs.QUALITY_SURVIVAL_SQL, ["sex", "period_5", "entity"]),
    ("quality_general_by_year", jobs.QUALITY_GENERAL_BY_YEAR_SQL, ["yoi", "sex", "entity", "region"]),
    ("survival_loss_by_region", jobs.SURVIVAL_LOSS_BY_REGION_SQL, ["yoi", "region", "entity"]),
    ("death_top_region_check", jobs.DEATH_TOP_REGION_CHECK_SQL, ["year", "sex", "agegroup", "entity"]),
    ("mortality_incidence_trend", jobs.MORTALITY_INCIDENCE_TREND_SQL, ["year", "entity"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys)


def test_yearly_quality_adds_up_to_counts(spark, sf001, duck001):
    got = jobs.quality_general_by_year(spark, sf001).toPandas()
    assert not got.duplicated(["sex", "yoi", "entity", "region"]).any()
    top = got[(got.entity == 990) & (got.region == 10)].set_index(["sex", "yoi"])
    want = duck001.execute("""
        SELECT sex, yoi, count(*) AS n, count(*) FILTER (WHERE bod IN (5, 6, 7)) AS mv
        FROM (SELECT DISTINCT * FROM tumour_records) WHERE excl_imp_total = 0 AND entity_level_10 = 990 GROUP BY ALL
    """).fetchall()
    assert len(top) == 66 and top.no_cases_included.sum() == sum(n for _, _, n, _ in want)
    for sex, yoi, n, mv in want:
        assert top.loc[(sex, yoi), "no_cases_included"] == n
        assert top.loc[(sex, yoi), "pct_mv"] == pytest.approx(100 * mv / n, abs=0.00501)
    deaths = duck001.execute("SELECT sum(cancer_death_count) FROM death_counts WHERE entity = 990 AND region = 10 AND year <= 2022 AND sex IN (1, 2)").fetchone()[0]
    assert top.cancer_death_count.sum() == deaths


def test_quality_of_a_subset(spark, sf001, duck001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("tumour_records", "entity_labels")]
    got = quality.survival_quality(spark, *tables, jobs.SETTINGS, by=["entity"], subset=F.col("vit_sta") == 2)
    want = duck001.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM tumour_records) WHERE vit_sta = 2 AND entity_level_10 = 990").fetchone()[0]
    assert got.where("entity = 990").first().cancer_record_count == want
    with pytest.raises(ValueError):
        quality.survival_quality(spark, *tables, jobs.SETTINGS, by=["sex"])
