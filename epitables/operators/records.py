"""Record selection shared by the statistics: distinct records, inclusion rules
and the as-of view of an earlier release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.functions.bitmap import free_name, key_bits, marked
from epitables.functions.columns import utc_instant
from epitables.session import ensure_checkpoint_dir


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None, key: str = "record_id") -> DataFrame:
    """One row per `key`, keeping only `columns` (plus the key).

    Repeated deliveries of a record are exact copies, so any copy may stand for the
    record. The projection comes first so that the shuffle on the key moves only the
    columns a statistic needs; the deduplication aggregates partially before the
    shuffle, so a record delivered many times costs one row per partition.
    """
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        df = df.select(*cols)
    return df.dropDuplicates([key])


def without_copies(df: DataFrame, columns: Sequence[str] | None = None, key: str = "record_id") -> DataFrame:
    """As `distinct_records`, for wide rows of which few are repeated.

    An aggregate over all rows would hold nearly every one of them whole, before the shuffle
    and after it.  Here only the keys are counted; a bitmap of those with several rows tells
    most other rows apart, which stay where they are, and the rest are de-duplicated.
    """
    ensure_checkpoint_dir(df.sparkSession)
    several = df.groupBy(key).count().where("count > 1").select(F.xxhash64(key)).checkpoint(eager=True)
    hashed, repeated = free_name(df, "key_hash"), free_name(df, "repeated")
    tagged = marked(df.withColumn(hashed, F.xxhash64(key)), [hashed], key_bits(several), repeated)
    copied = distinct_records(tagged.where(F.col(repeated)), columns or df.columns, key)
    return tagged.where(~F.col(repeated)).select(*copied.columns).union(copied)


def write_distinct_records(df: DataFrame, folder: str, columns: Sequence[str] | None = None,
                           key: str = "record_id") -> DataFrame:
    """De-duplicate the records once, write them to `folder` and read them back.

    Jobs that build several tables (a release, two releases to compare) would
    otherwise shuffle every record once per table to drop repeated deliveries.
    Writing the distinct records to shared storage costs a shuffle of their keys and one
    write, cuts the lineage, and survives lost executors: the tables then read the written
    copy with `Settings.records_distinct` set.
    """
    without_copies(df, columns, key).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def included_for_incidence(df: DataFrame) -> DataFrame:
    """Records not excluded from incidence (excl_imp_total == 0); pushed down to the scan."""
    return df.where(F.col("excl_imp_total") == 0)


def included_for_survival(df: DataFrame) -> DataFrame:
    return df.where(F.col("excl_surv_total") == 0)


def as_of(df: DataFrame, cutoff: str, ts_col: str = "registered_at") -> DataFrame:
    """The records a release taken at `cutoff` (a UTC timestamp string) would have seen.

    Rebuilding an earlier release from registration times shows how much of a
    release-to-release difference comes from late registrations.
    """
    return df.where(F.col(ts_col) < utc_instant(cutoff))


def subset(df: DataFrame, cond: Column | None) -> DataFrame:
    """Restrict the rows counted; a NULL condition excludes the row."""
    return df if cond is None else df.where(F.coalesce(cond, F.lit(False)))
