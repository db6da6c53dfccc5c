"""Validation, repeats and conflicts in a delivery, taken in at once or as a stream."""

import os
import tempfile

from pyspark.sql import functions as F

from epitables.sources.ingest import ingest_tumour_records, resolve_copies
from epitables.sources.tables import TUMOUR_RECORDS
from epitables.streaming.ingest import clean_and_quarantine, run_record_ingest_stream

VALID = {f.name: 0 for f in TUMOUR_RECORDS.fields if f.name.startswith("excl")} | {"sex": 1, "yoi": 2000, "vit_sta": 1}


def _delivery(spark, rows):
    """Made-up records: each of `rows` overrides some columns of a valid one."""
    columns = [f.name for f in TUMOUR_RECORDS.fields]
    df = spark.createDataFrame([tuple((VALID | r).get(c) for c in columns if c != "registered_at") for r in rows],
                               ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TUMOUR_RECORDS.fields if f.name != "registered_at"))
    # Copies of record 6 differ by a microsecond.
    moment = F.when(F.col("bod") == 7, "2020-01-01 00:00:00.000001").otherwise("2020-01-01 00:00:00.000002")
    return df.withColumn("registered_at", moment.cast("timestamp")).withColumn("bod", F.lit(None).cast("int")).select(*columns)


ROWS = [
    {"record_id": 1},
    {"record_id": 2}, {"record_id": 2},
    {"record_id": 3, "sex": 5}, {"record_id": 3, "sex": 5},
    {"record_id": 4}, {"record_id": 4, "sex": 5}, {"record_id": 4, "yoi": 1900},
    {"record_id": 5, "region": 11, "yob": None}, {"record_id": 5, "region": None, "yob": 11},
    {"record_id": 6, "bod": 7}, {"record_id": 6, "bod": 8},
]
QUARANTINED = [
    (3, "sex_not_1_or_2"), (4, "conflicting_copies"), (4, "sex_not_1_or_2"), (4, "yoi_outside_years"),
    (5, "conflicting_copies"), (5, "conflicting_copies"), (6, "conflicting_copies"), (6, "conflicting_copies"),
]


def _check(clean, quarantine):
    assert clean.columns == [f.name for f in TUMOUR_RECORDS.fields]
    assert sorted(r.record_id for r in clean.collect()) == [1, 2]
    assert sorted((r.record_id, r.failed_rule) for r in quarantine.collect()) == QUARANTINED


def test_batch_and_stream_agree(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    landing, whole, streamed = (os.path.join(folder, n) for n in ("landing", "whole", "streamed"))
    for rows in (ROWS[::2], ROWS[1::2]):
        _delivery(spark, rows).write.mode("append").parquet(landing)
        run_record_ingest_stream(spark, landing, streamed)
    _check(*clean_and_quarantine(spark, streamed))
    clean, quarantine = ingest_tumour_records(spark, landing, whole)
    _check(clean, quarantine)
    # Taking in the clean table again changes nothing.
    clean.write.parquet(os.path.join(folder, "clean"))
    again, nothing = ingest_tumour_records(spark, os.path.join(folder, "clean"), os.path.join(folder, "again"))
    assert sorted(again.collect()) == sorted(clean.collect()) and nothing.isEmpty()


def test_empty_delivery(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    _delivery(spark, []).write.parquet(os.path.join(folder, "landing"))
    clean, quarantine = ingest_tumour_records(spark, os.path.join(folder, "landing"), os.path.join(folder, "out"))
    assert clean.isEmpty() and quarantine.isEmpty()


def test_single_records_stay_where_they_are(spark):
    """Without broadcast joins, only rows of repeated records go through a shuffle."""
    rows = spark.range(20_000).selectExpr("if(id < 9000, id % 3000, id) as record_id", "'x' as note", "cast(null as string) as failed_rule")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = resolve_copies(rows, ["record_id", "note"])
        assert out.count() == out.select("record_id").distinct().count() == 14_000
        # Rows that were not moved still follow each other as they were read.
        ids = [r.record_id for r in out.where("record_id >= 9000").collect()]
        assert sum(b == a + 1 for a, b in zip(ids, ids[1:])) > 8_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
