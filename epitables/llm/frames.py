"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from epitables.functions.bitmap import free_name, key_bits, may_be_in
from epitables.session import ensure_checkpoint_dir

__all__ = [
    "broadcast_if_small", "free_name", "gathered", "kept", "key_bits", "lower_ascii", "may_be_in", "one_row_each", "with_values", "written",
]

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Rows that are worth a task of their own: of numbers alone, and with texts or arrays.
NARROW_ROWS, WIDE_ROWS = 100_000, 2_000


def kept(df: DataFrame) -> DataFrame:
    """Evaluate `df` once into the session's shared checkpoint folder.

    Later steps read the stored rows, which outlive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def gathered(df: DataFrame) -> DataFrame:
    """As `kept`, in no more partitions than its rows are worth.

    Every task of a later shuffle writes files, even without rows.  A table that fits one
    partition is grouped and joined with its like without any shuffle."""
    rows = Observation()
    stored = kept(df.observe(rows, F.count(F.lit(1)).alias("n")))
    narrow = all(isinstance(f.dataType, NumericType) for f in df.schema)
    return stored.coalesce(rows.get.get("n", 0) // (NARROW_ROWS if narrow else WIDE_ROWS) + 1)


def written(df: DataFrame) -> DataFrame:
    """As `kept`, but stored by column in Parquet: smaller, for wide tables read in part."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/corpus-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text):
    """Lower-case A-Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcasting when it has at most `max_rows` rows; otherwise leave
    the choice of join to Spark.  `df` should be cheap to count, as `kept` rows are."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def one_row_each(df: DataFrame, keys: list[str], broadcast_rows: int) -> DataFrame:
    """`df` with one row for each value of `keys`.  Only rows whose keys repeat are moved."""
    repeated = gathered(df.groupBy(*keys).count().where("count > 1").select(*keys))
    if repeated.isEmpty():
        return df
    repeated = broadcast_if_small(repeated, broadcast_rows)
    return df.join(repeated, keys, "left_anti").unionByName(df.join(repeated, keys, "left_semi").dropDuplicates(keys))


def with_values(rows: DataFrame, values: DataFrame, key: str, heavy_rows: int = 10_000) -> DataFrame:
    """Give every row of `rows` the further columns of `values`, which has one row for each
    value of `key` (NULL is one too) and says in `n_rows` how many rows have it.

    Keys with over `heavy_rows` rows are few, the number of rows / `heavy_rows` at most:
    they are broadcast, so that their rows stay where they are.  The others are joined by
    a shuffle, in which no task meets a large group."""
    values = kept(values.withColumnRenamed(key, "other_key"))
    same = F.col(key).eqNullSafe(F.col("other_key"))
    heavy = F.broadcast(values.where(F.col("n_rows") > heavy_rows))
    found = rows.join(heavy, same)
    rest = rows.join(heavy, same, "left_anti").join(values.where(F.col("n_rows") <= heavy_rows), same)
    return found.union(rest).drop("other_key", "n_rows")
