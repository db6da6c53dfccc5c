"""Continuous ingestion of tumour records.

Each micro-batch is validated with the same rules as a batch ingestion and appended, in one
write, to `<folder>/rows/batch_id=<n>` with the rule that each row failed, if any; a
replayed batch overwrites its own folder. Exact repeats across batches are dropped by
`dropDuplicates` in the checkpointed state, keyed on the record id and a digest of the
whole row, so the state holds a short key per distinct row instead of its free text.

A copy that differs from an earlier one withdraws a record that was clean until then. The
clean table and the quarantine are therefore decided when read, which shuffles record ids
and digests and only the rows of repeated records, exactly as a batch ingestion of
everything received would decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epitables.sources import fs
from epitables.sources.ingest import first_failed_rule, resolve_copies, row_digest, split, tumour_record_rules
from epitables.sources.tables import TUMOUR_RECORDS
from epitables.streaming.state import use_disk_backed_state

COLUMNS = [f.name for f in TUMOUR_RECORDS.fields]
STORED = T.StructType([*TUMOUR_RECORDS.fields, T.StructField("failed_rule", T.StringType())])


def run_record_ingest_stream(
    spark: SparkSession, landing: str, folder: str, first_year: int = 1990, last_year: int = 2022,
    max_files_per_trigger: int = 100,
) -> None:
    """Ingest every file now in `landing` and stop; resumable from `folder`."""
    rule = first_failed_rule(tumour_record_rules(first_year, last_year))
    use_disk_backed_state(spark)
    stream = (
        spark.readStream.schema(TUMOUR_RECORDS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
        .withColumn("_row_digest", row_digest(COLUMNS))
        .dropDuplicates(["record_id", "_row_digest"])
        .drop("_row_digest")
        .withColumn("failed_rule", rule)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(fs.join(folder, "rows", f"batch_id={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", fs.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def clean_and_quarantine(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantine) from everything ingested so far."""
    rows = spark.read.schema(STORED).parquet(fs.join(folder, "rows"))
    return split(resolve_copies(rows, COLUMNS))
