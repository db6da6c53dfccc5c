"""Upserting a delivery into a stored table keyed on record_id."""

import os
import tempfile

from epitables.sources.ingest import merge_delivery

SCHEMA = "record_id long, yoi int, note string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_inserts_replaces_and_collapses_copies(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    table = os.path.join(folder, "records")
    # Stored rows: record 1 stored twice (a repeated delivery), record 2 with a NULL note.
    spark.createDataFrame([(1, 2001, "a"), (1, 2001, "a"), (2, 2002, None), (3, 2003, "c")], SCHEMA) \
        .write.parquet(table)
    # Delivery: record 3 replaced, record 4 new and delivered twice.
    delivery = spark.createDataFrame([(3, 2013, "c2"), (4, 2004, "d"), (4, 2004, "d")], SCHEMA)

    first = _rows(merge_delivery(spark, table, delivery))
    assert first == [(1, 2001, "a"), (2, 2002, None), (3, 2013, "c2"), (4, 2004, "d")]

    again = _rows(merge_delivery(spark, table, delivery))
    assert again == first


def test_merge_of_empty_delivery_keeps_one_row_per_key(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    table = os.path.join(folder, "records")
    spark.createDataFrame([(7, 1999, "x"), (7, 1999, "x")], SCHEMA).write.parquet(table)
    merged = merge_delivery(spark, table, spark.createDataFrame([], SCHEMA))
    assert _rows(merged) == [(7, 1999, "x")]
