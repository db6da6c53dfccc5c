import pytest

from epitables.operators.records import write_distinct_records


@pytest.fixture
def shuffled_joins(spark):
    """Without broadcast joins, so that moved rows show."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_only_repeated_records_are_moved(spark, tmp_path, shuffled_joins):
    rows = spark.range(20_000).selectExpr("if(id < 9000, id % 3000, id) as record_id", "'x' as note", "1 as sex")
    out = write_distinct_records(rows, str(tmp_path / "records"), ["sex"])
    assert out.columns == ["record_id", "sex"]
    assert out.count() == out.select("record_id").distinct().count() == 14_000
    # Rows that were not moved still follow each other as they were read.
    ids = [r.record_id for r in out.where("record_id >= 9000").collect()]
    assert sum(b == a + 1 for a, b in zip(ids, ids[1:])) > 8_000


def test_distinct_records_of_odd_rows(spark, tmp_path):
    schema = "record_id long, sex int"
    rows = spark.createDataFrame([(None, 1), (None, 1), (1, None), (1, None), (2, 1), (3, None)], schema)
    out = write_distinct_records(rows, str(tmp_path / "odd"))
    assert sorted(out.collect(), key=str) == sorted([(None, 1), (1, None), (2, 1), (3, None)], key=str)
    assert write_distinct_records(rows.limit(0), str(tmp_path / "none")).isEmpty()
