import re

import pytest

from epitables.config import Settings
from epitables.jobs import prevalence as jobs
from epitables.operators.prevalence import follow_up_per_subject, prevalent_counts
from epitables.sources.tables import TUMOUR_RECORDS
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

CASES = [
    ("follow_up_per_subject", jobs.FOLLOW_UP_PER_SUBJECT_SQL, ["subject_id", "entity"]),
    ("prevalence_counts", jobs.PREVALENCE_SQL,
     ["sex", "region", "entity", "observation_year", "full_years_since_entry"]),
    ("prevalence_by_age", jobs.PREVALENCE_BY_AGE_SQL,
     ["sex", "region", "agegroup", "entity", "observation_year", "full_years_since_entry"]),
    ("prevalence_chosen_years", jobs.PREVALENCE_CHOSEN_YEARS_SQL,
     ["entity", "observation_year", "full_years_since_entry"]),
    ("prevalence_latest_diagnosis", jobs.PREVALENCE_LATEST_DIAGNOSIS_SQL,
     ["entity", "observation_year", "full_years_since_entry"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys)


def test_prevalence_never_falls_with_window(spark, sf001):
    pdf = jobs.prevalence_counts(spark, sf001).toPandas()
    wide = pdf.pivot_table(
        index=["sex", "region", "entity", "observation_year"], columns="full_years_since_entry",
        values="prevalent_patient_count",
    )
    labels = ["0 - 0", "0 - 2", "0 - 4", "0 - 9", "0 - 999"]
    for a, b in zip(labels, labels[1:]):
        assert (wide[a] <= wide[b]).all()


def _records(spark, *rows):
    full = {"sex": 1, "region": 11, "yob": 1950, "exit_year": 2015, "vit_sta": 2, "excl_imp_total": 0}
    return spark.createDataFrame([tuple((full | r).get(f.name) for f in TUMOUR_RECORDS) for r in rows], TUMOUR_RECORDS)


def test_first_record_of_each_entity(spark):
    records = _records(
        spark,
        dict(record_id=3, subject_id=1, yoi=2010, entity_level_10=1, entity_level_20=2, entity_level_30=2),
        dict(record_id=2, subject_id=1, yoi=2011, entity_level_10=1, entity_level_20=4, entity_level_30=2),
        dict(record_id=1, subject_id=1, yoi=2012, entity_level_30=4, excl_imp_total=0),
        # Copies that differ: the smallest values count, NULL before all others.
        dict(record_id=5, subject_id=2, yoi=2010, entity_level_10=1, region=12),
        dict(record_id=5, subject_id=2, yoi=2010, entity_level_10=1, region=None),
        # Unknown years come first, and rows without a subject belong together.
        dict(record_id=7, yoi=2001, entity_level_10=1),
        dict(record_id=8, yoi=None, entity_level_10=1),
        dict(record_id=9, subject_id=3, yoi=2001),
    )
    found = follow_up_per_subject(records, Settings()).select("subject_id", "entity", "record_id", "entry_year", "region").collect()
    assert {tuple(r) for r in found} == {
        (1, 1, 3, 2010, 11), (1, 2, 3, 2010, 11), (1, 4, 2, 2011, 11), (2, 1, 5, 2010, None), (None, 1, 8, None, 11),
    }
    assert len(found) == 5


def test_records_are_sorted_before_they_are_repeated(spark):
    plan = follow_up_per_subject(_records(spark), Settings())._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort ") and "SortAggregate" not in plan


def test_only_cells_are_counted(spark):
    """Grouped by years of entry, exit or birth, each task would hold nearly all its subjects."""
    labels = spark.createDataFrame([(1, "one")], "entity int, label string")
    found = prevalent_counts(spark, _records(spark), labels, Settings(), by_age=True)
    groups = re.findall(r"Aggregate\(keys=\[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert groups and not any(re.search("yob|entry_year|exit_year", keys) for keys in groups)
