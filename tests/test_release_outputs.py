import datetime

import pytest
from epitables.jobs.common import SETTINGS, load


def test_patients_are_stored_once_for_all_survival_tables(spark, tmp_path):
    from epitables.config import Settings
    from epitables.plans.release import release_builders
    from epitables.sources.tables import SCHEMAS

    day = datetime.date(2000, 1, 1)
    patient = dict(sex=1, yoi=2000, yob=1950, agegroup_icss=2, weights_icss=0.5, diagnosis_date=day, exit_date=day.replace(year=2003), vit_sta=1,
                   excl_surv_total=0, entity_level_10=1, entity_level_20=2, entity_level_30=3)
    rows = {"tumour_records": [patient | {"record_id": i % 4} for i in range(6)], "entity_labels": [{"entity": 1}],
            "life_table": [{"year": 2000 + j, "sex": 1, "age": 50 + j, "survival_probability": 0.9} for j in range(10)]}
    load = lambda name: spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows[name]], SCHEMAS[name])
    builders = release_builders(spark, load, Settings(), str(tmp_path))
    for width in ("05", "10"):
        assert builders[f"survival_statistics_agespecific_survivaltime_05_period_{width}"]().count() > 0
    stored = [spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()]
    assert sum(table.count() for table in stored if "follow_up_days" in table.columns) == 4
