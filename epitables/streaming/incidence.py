"""Incidence counts kept current while tumour records arrive as a stream.

Arrivals may come in any registration order, years late, and repeated. A record
counts once however often and however late it arrives: `dropDuplicates` on
record_id keeps the ids already seen in the checkpointed state store. Each
micro-batch aggregates only its new records to per-cell counts and writes them
to `<folder>/counts/batch_id=<n>`, overwriting that batch's own folder, so a batch
replayed after a restart replaces its output instead of adding to it. The
current table is the sum of the batch counts, zero-filled over the grid: a small
read, since each batch's counts are bounded by the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.operators import strata
from epitables.operators.counts import COUNT, incidence_grid
from epitables.sources import fs
from epitables.sources.tables import TUMOUR_RECORDS
from epitables.streaming.state import use_disk_backed_state

KEYS = ["yoi", "sex", "region", "agegroup", "entity"]


def _batch_counts(batch: DataFrame, settings: Settings) -> DataFrame:
    df = strata.explode_entities(batch, settings.entity_level_columns)
    return strata.aggregate_with_national_total(df, KEYS, [F.count(F.lit(1)).alias(COUNT)], settings)


def run_incidence_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    settings: Settings,
    max_files_per_trigger: int = 100,
) -> None:
    """Process every file now in `landing` (trigger available-now) and stop.

    `folder` holds the checkpoint and the per-batch counts; calling again with the
    same folder resumes from the checkpoint.  A micro-batch takes up to
    `max_files_per_trigger` files: each one opens and commits the whole state once,
    which for small files costs far more than counting their rows.
    """
    cols = ["record_id", "excl_imp_total", *[c for c in KEYS if c != "entity"], *settings.entity_level_columns]
    use_disk_backed_state(spark)
    stream = (
        spark.readStream.schema(TUMOUR_RECORDS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
        .select(*cols)
        .where(F.col("excl_imp_total") == 0)
        .dropDuplicates(["record_id"])
    )
    out = fs.join(folder, "counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = _batch_counts(batch, settings)
        counts.write.mode("overwrite").parquet(fs.join(out, f"batch_id={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", fs.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_incidence(spark: SparkSession, folder: str, entity_labels: DataFrame, settings: Settings) -> DataFrame:
    """The incidence table as of the batches processed so far."""
    grid = incidence_grid(spark, entity_labels, settings)
    path = fs.join(folder, "counts")
    if not fs.list_names(spark, path):
        return grid.withColumn(COUNT, F.lit(0).cast("long")).select(*KEYS, COUNT)
    partial = spark.read.parquet(path).groupBy(*KEYS).agg(F.sum(COUNT).cast("long").alias(COUNT))
    return strata.zero_fill(grid, partial, KEYS, {COUNT: 0}).select(*KEYS, COUNT)
