"""Release-table jobs write their table under its release name and return the
written copy; the undefined-code job writes both the code list and the rows."""

import pytest

from epitables.jobs import counts, prevalence, quality


@pytest.mark.parametrize(
    "job, name",
    [
        (counts.incidence_counts, "cancer_record_count_dataset"),
        (prevalence.prevalence_by_age, "prevalent_patient_count_dataset"),
        (quality.quality_general, "imp_quality_general_statistics_dataset"),
        (quality.quality_exclusion, "imp_quality_exclusion_statistics_dataset"),
        (quality.quality_survival, "survival_quality_statistics_dataset"),
    ],
)
def test_job_returns_its_written_table(spark, sf001, job, name):
    df = job(spark, sf001)
    files = df.inputFiles()
    assert files
    assert all(f"/{name}/" in f for f in files)
    assert not any(".staging-" in f for f in files)
