"""Streams over many small files: few micro-batches, repeats counted once across restarts."""

import os

from epitables.config import Settings
from epitables.sources.tables import TUMOUR_RECORDS
from epitables.streaming.incidence import current_incidence, run_incidence_stream


def _land(spark, schema, rows, folder):
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).repartition(6).write.mode("append").parquet(folder)


def _batches(folder):
    return sum(name.startswith("batch_id=") for name in os.listdir(folder))


def test_incidence_of_many_small_files(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "stream")
    record = dict(excl_imp_total=0, yoi=2010, sex=1, region=11, agegroup=5, entity_level_10=7)
    for wave in (range(12), range(6, 18)):
        _land(spark, TUMOUR_RECORDS, [record | {"record_id": i} for i in wave], landing)
        run_incidence_stream(spark, landing, folder, Settings())
    labels = spark.createDataFrame([(7, "seven")], "entity int, label string")
    found = current_incidence(spark, folder, labels, Settings()).where("cancer_record_count > 0").collect()
    assert sorted((r.region, r.cancer_record_count) for r in found) == [(10, 18), (11, 18)]
    assert _batches(os.path.join(folder, "counts")) <= 4
