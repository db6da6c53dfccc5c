"""Ingestion of deliveries: declared-schema reads, row validation with quarantine,
de-duplication, and upserts of new deliveries into the stored records table.

Each row is checked against an ordered list of rules; an invalid row goes to the
quarantine table with the name of the first rule it fails and never reaches the
clean table. Copies of a record that differ in any column quarantine the whole
record, valid copies too: no copy can be trusted over another. Exact repeats of a row
appear once, in whichever table the row belongs to.

Rows of delimited text that can't be read faithfully are quarantined as well, with their text
as received.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitables.functions.bitmap import key_bits, marked
from epitables.operators.codes import normalise_code
from epitables.session import ensure_checkpoint_dir
from epitables.sources import delimited, fs
from epitables.sources.tables import DEATH_CERTIFICATES, TUMOUR_RECORDS

IMP_REASONS = ["excl_imp_icd10conversion", "excl_imp_entitymissing", "excl_imp_benign", "excl_imp_duplicate"]
FLAGS = [f.name for f in TUMOUR_RECORDS.fields if f.name.startswith("excl")]


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _null_or(col: str, lo: int, hi: int) -> Column:
    return F.col(col).isNull() | F.col(col).between(lo, hi)


def tumour_record_rules(first_year: int = 1990, last_year: int = 2022) -> list[tuple[str, Column]]:
    """Ordered (rule name, condition a valid row satisfies)."""
    flags_ok = F.lit(True)
    for c in FLAGS:
        flags_ok = flags_ok & F.col(c).isin(0, 1)
    return [
        ("sex_not_1_or_2", F.col("sex").isin(1, 2)),
        ("yoi_outside_years", F.col("yoi").between(first_year, last_year)),
        ("vit_sta_not_1_2_3", F.col("vit_sta").isin(1, 2, 3)),
        ("flag_not_0_or_1", flags_ok),
        ("excl_imp_total_not_max_of_reasons", F.col("excl_imp_total") == F.greatest(*[F.col(c) for c in IMP_REASONS])),
        ("region_outside_10_15", _null_or("region", 10, 15)),
        ("agegroup_outside_1_18", _null_or("agegroup", 1, 18)),
    ]


def death_certificate_rules(first_year: int = 1990, last_year: int = 2023) -> list[tuple[str, Column]]:
    return [
        ("sex_not_1_or_2", F.col("sex").isin(1, 2)),
        ("year_outside_years", F.col("year").between(first_year, last_year)),
        ("agegroup_outside_1_18", F.col("agegroup").between(1, 18)),
    ]


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, NULL when it passes all."""
    expr = None
    for name, cond in rules:
        expr = F.when(~_ok(cond), F.lit(name)) if expr is None else expr.when(~_ok(cond), F.lit(name))
    return expr


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a delivery with its declared schema (never inferred).  `csv` adds the columns that
    say why a row can't be read (see `delimited`)."""
    if fmt == "csv":
        return delimited.read_delimited(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def _judged(rows: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """`rows` with `failed_rule`: why they couldn't be read, or else the first rule they fail."""
    failed = first_failed_rule(rules)
    return rows.withColumn("failed_rule", F.coalesce(delimited.REFUSED, failed) if delimited.REFUSED in rows.columns else failed)


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row. The hash function skips NULLs, so which columns are
    NULL is hashed as well."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def resolve_copies(rows: DataFrame, columns: Sequence[str], key: str = "record_id") -> DataFrame:
    """`rows` without exact repeats, `failed_rule` being 'conflicting_copies' for valid rows
    whose key has a copy that differs in any of `columns`, valid or not.

    Only keys and digests are shuffled to find the keys with several copies; a bitmap of
    those then tells most other rows apart, which stay where they are.  So only the rows of
    repeated keys, few in a registry, are compared and moved, however many they become.
    """
    tagged = rows.withColumn("_digest", row_digest(columns)).withColumn("_hash", F.xxhash64(key))
    copies = tagged.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_copies"), (F.min("_digest") != F.max("_digest")).alias("_differ")
    ).where("_copies > 1")
    ensure_checkpoint_dir(rows.sparkSession)
    copies = copies.checkpoint(eager=True)
    tagged = marked(tagged, ["_hash"], key_bits(copies.select(F.xxhash64("_key"))), "_repeated")
    alone = tagged.where("not _repeated").select(*columns, "failed_rule")
    joined = tagged.where("_repeated").join(copies, F.col(key).eqNullSafe(F.col("_key")), "left")
    conflict = F.when(F.col("_differ"), F.lit("conflicting_copies"))
    judged = joined.withColumn("failed_rule", F.coalesce("failed_rule", conflict))
    single = judged.where(F.col("_copies").isNull())
    several = judged.where(F.col("_copies").isNotNull()).dropDuplicates([key, "_digest"])
    return alone.unionByName(single.unionByName(several).select(*columns, "failed_rule"))


def split(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with `failed_rule`)."""
    return judged.where("failed_rule is null").drop("failed_rule"), judged.where("failed_rule is not null")


def ingest_tumour_records(
    spark: SparkSession, source: str, folder: str, fmt: str = "parquet", first_year: int = 1990, last_year: int = 2022
) -> tuple[DataFrame, DataFrame]:
    """Validate a tumour-record delivery into `<folder>/table=clean` and `<folder>/table=quarantine`.

    Returns the written (clean, quarantine) tables read back from storage.
    """
    df = read_declared(spark, source, TUMOUR_RECORDS, fmt)
    judged = _judged(df, tumour_record_rules(first_year, last_year))
    return _write_tables(resolve_copies(judged, df.columns), folder)


def ingest_death_certificates(
    spark: SparkSession, source: str, folder: str, fmt: str = "parquet", first_year: int = 1990, last_year: int = 2023
) -> tuple[DataFrame, DataFrame]:
    """Validate certificates, normalise cause codes and keep one row per death_id."""
    df = read_declared(spark, source, DEATH_CERTIFICATES, fmt)
    valid, invalid = split(_judged(df, death_certificate_rules(first_year, last_year)))
    clean = valid.withColumn("icd_code", normalise_code(F.col("icd_code"))).dropDuplicates(["death_id"])
    return _write_tables(clean.withColumn("failed_rule", F.lit(None).cast("string")).unionByName(invalid), folder)


def _write_tables(judged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables in one pass over the delivery and read them back."""
    table = F.when(F.col("failed_rule").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    judged.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(folder)
    schema = T.StructType([*judged.schema.fields, T.StructField("table", T.StringType())])
    stored = judged.sparkSession.read.schema(schema).parquet(folder)
    clean, quarantine = (stored.where(F.col("table") == name).drop("table") for name in ("clean", "quarantine"))
    return clean.drop("failed_rule", delimited.LINE, delimited.REFUSED, delimited.BAD_COLUMN), quarantine


def delivery_outcomes(clean: DataFrame, quarantine: DataFrame, columns: Sequence[str], key: str = "record_id") -> DataFrame:
    """What became of each delivered `key` of a text delivery: `outcome` ('clean',
    'unreadable_value', 'wrong_length' or 'invalid_row'), `bad_column`, and the clean row's
    `columns`."""
    refused = F.coalesce(delimited.REFUSED, F.lit("invalid_row")).alias("outcome")
    empty = [F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in columns]
    kept = clean.select(key, F.lit("clean").alias("outcome"), F.lit(None).cast("string").alias(delimited.BAD_COLUMN), *columns)
    return kept.union(quarantine.dropDuplicates([key]).select(key, refused, delimited.BAD_COLUMN, *empty))


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, key: str = "record_id") -> DataFrame:
    """Upsert `delivery` into the Parquet table at `table` by `key`, in place.

    New keys are inserted and existing ones replaced by the delivered row; repeated
    rows, delivered or already stored, appear once, so the table leaves the merge
    with one row per key. The merged table is written beside the old one and
    swapped in by two renames, between which the table is missing for a moment; the
    old one is kept as `<table>.replaced-<n>`, and put back if the second rename
    fails. Applying the same delivery again gives the same table.
    """
    stored = spark.read.parquet(table)
    incoming = delivery.select(*stored.columns).dropDuplicates([key])
    kept = stored.join(incoming.select(key), key, "left_anti").dropDuplicates([key])
    merged = kept.unionByName(incoming)
    tag = uuid.uuid4().hex
    staging = f"{table.rstrip('/')}.merging-{tag}"
    merged.write.mode("errorifexists").parquet(staging)
    backup = f"{table.rstrip('/')}.replaced-{tag}"
    if not fs.rename(spark, table, backup):
        raise RuntimeError(f"could not set the old table {table} aside")
    if not fs.rename(spark, staging, table):
        restored = fs.rename(spark, backup, table)
        raise RuntimeError(f"could not swap the merged table into {table}; the old one is at {table if restored else backup}")
    return spark.read.parquet(table)
