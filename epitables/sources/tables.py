"""Declared schemas of the registry inputs and Parquet readers.

Schemas are declared, never inferred, so a delivery with a missing or retyped
column fails before any statistic runs. Readers select only the declared columns;
Catalyst then prunes the scan further to what each job touches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epitables.sources import fs

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TUMOUR_RECORDS = _schema(
    ("record_id", _L),
    ("subject_id", _L),
    ("sex", _I),
    ("region", _I),
    ("yob", _I),
    ("yoi", _I),
    ("agegroup", _I),
    ("period_5", _I),
    ("diagnosis_date", T.DateType()),
    ("exit_date", T.DateType()),
    ("exit_year", _I),
    ("vit_sta", _I),
    ("icd_version", _I),
    ("icd_code", _S),
    ("entity_level_10", _I),
    ("entity_level_20", _I),
    ("entity_level_30", _I),
    ("bod", _I),
    ("excl_imp_total", _I),
    ("excl_imp_icd10conversion", _I),
    ("excl_imp_entitymissing", _I),
    ("excl_imp_benign", _I),
    ("excl_imp_duplicate", _I),
    ("excl_surv_total", _I),
    ("excl_surv_age", _I),
    ("excl_surv_dco", _I),
    ("excl_surv_autopsy", _I),
    ("excl_surv_negativefou", _I),
    ("excluded_multiple", _I),
    ("agegroup_icss", _I),
    ("weights_icss", _D),
    ("registered_at", T.TimestampType()),
    ("source_note", _S),
)

DEATH_CERTIFICATES = _schema(
    ("death_id", _L),
    ("subject_id", _L),
    ("year", _I),
    ("sex", _I),
    ("region", _I),
    ("agegroup", _I),
    ("icd_version", _I),
    ("icd_code", _S),
    ("registered_at", T.TimestampType()),
)

DEATH_COUNTS = _schema(
    ("year", _I),
    ("sex", _I),
    ("region", _I),
    ("agegroup", _I),
    ("entity", _I),
    ("cancer_death_count", _L),
)

POPULATION_MIDYEAR = _schema(
    ("year", _I), ("sex", _I), ("region", _I), ("agegroup", _I), ("pop_midyear", _D)
)

POPULATION_PROJECTION = _schema(
    ("year", _I), ("sex", _I), ("age", _I), ("region", _I), ("pop_midyear", _D)
)

LIFE_TABLE = _schema(("year", _I), ("sex", _I), ("age", _I), ("survival_probability", _D))

ENTITY_HIERARCHY = _schema(
    ("entity_level_30", _I), ("entity_level_20", _I), ("entity_level_10", _I)
)

ENTITY_LABELS = _schema(("entity", _I), ("label", _S))

ICD_ENTITY_MAP = _schema(("icd_version", _I), ("icd_code", _S), ("entity_level_30", _I))

SCHEMAS: dict[str, T.StructType] = {
    "tumour_records": TUMOUR_RECORDS,
    "death_certificates": DEATH_CERTIFICATES,
    "death_counts": DEATH_COUNTS,
    "population_midyear": POPULATION_MIDYEAR,
    "population_projection": POPULATION_PROJECTION,
    "life_table": LIFE_TABLE,
    "entity_hierarchy": ENTITY_HIERARCHY,
    "entity_labels": ENTITY_LABELS,
    "icd_entity_map": ICD_ENTITY_MAP,
}


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or carries it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from `<root>/<name>.parquet` and check its declared schema.

    The Parquet footer schema is checked against the declaration and the declared
    columns are selected in declared order, so later code never depends on file layout.
    """
    expected = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path` and return the written table read back.

    The table is written to a staging folder beside `path` and renamed into place
    only after Spark's commit, so `path` never holds a partly written table, even
    when executors are lost or the job stops. An existing `path` is refused.
    """
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if not fs.rename(spark, staging, path):
        raise RuntimeError(f"could not move {staging} into place at {path}")
    return spark.read.parquet(path)
