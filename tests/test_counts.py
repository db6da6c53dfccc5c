import pytest

from epitables.jobs import counts as jobs
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

CASES = [
    ("incidence_counts", jobs.INCIDENCE_COUNTS_SQL, ["yoi", "sex", "region", "agegroup", "entity"]),
    ("count_total", jobs.COUNT_TOTAL_SQL, []),
    ("count_by_entity", jobs.COUNT_BY_ENTITY_SQL, ["entity"]),
    ("count_selected_entities", jobs.COUNT_SELECTED_ENTITIES_SQL, ["yoi", "entity"]),
    ("count_custom_grid", jobs.COUNT_CUSTOM_GRID_SQL, ["yoi", "sex", "region", "agegroup"]),
    ("count_region_total", jobs.COUNT_REGION_TOTAL_SQL, ["region"]),
    ("count_national_only", jobs.COUNT_NATIONAL_ONLY_SQL, ["yoi", "sex", "agegroup", "entity"]),
    ("national_incidence_series", jobs.NATIONAL_INCIDENCE_SERIES_SQL, ["yoi", "entity"]),
    ("count_verified_cases", jobs.COUNT_VERIFIED_CASES_SQL, ["yoi", "sex", "region", "agegroup", "entity"]),
    ("late_registrations_by_year", jobs.LATE_REGISTRATIONS_BY_YEAR_SQL, ["yoi", "entity"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys)


def test_region_total_law(spark, sf001):
    rows = {r["region"]: r["cancer_record_count"] for r in jobs.count_region_total(spark, sf001).collect()}
    assert rows[10] >= sum(v for k, v in rows.items() if k != 10)


def test_incidence_schema(spark, sf001):
    df = jobs.incidence_counts(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("yoi", "int"), ("sex", "int"), ("region", "int"), ("agegroup", "int"), ("entity", "int"),
        ("cancer_record_count", "bigint"),
    ]
