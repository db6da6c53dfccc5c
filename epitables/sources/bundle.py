"""Release bundles: tables as ';'-separated files with a header, logs as text, and
a metadata table of versions and settings.

Each table is written by Spark as a folder named `<file name>` holding its part
files, so writing and reading stay parallel at any table size; a reader treats the
folder as one file. NULL is written as an empty field.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epitables.config import Settings
from epitables.sources import fs

PLACEHOLDER = "%%PARTICIPANT_NAME%%"

MANIFEST_SCHEMA = "file_name string, kind string, n_rows long"


def write_table_csv(df: DataFrame, path: str) -> int:
    """Write `df` as ';'-separated text with a header; returns the rows written.

    The count is taken from the written files, so the table is computed once.
    """
    df.write.mode("errorifexists").option("sep", ";").option("header", True).option("nullValue", "").csv(path)
    return df.sparkSession.read.option("sep", ";").option("header", True).csv(path).count()


def write_log(spark: SparkSession, lines: Sequence[str], path: str) -> int:
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return len(lines)


def metadata_table(spark: SparkSession, settings: Settings, versions: Mapping[str, str]) -> DataFrame:
    rows = [(f"{k}_version" if not k.endswith("version") else k, v) for k, v in versions.items()]
    rows += settings.as_metadata()
    return spark.createDataFrame(rows, "name string, value string")


def write_archive_bundle(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    logs: Mapping[str, Sequence[str]],
    settings: Settings,
    versions: Mapping[str, str],
) -> DataFrame:
    """Write every table as `<name>.csv`, every log as `<name>.txt` and `metadata.csv`.

    Returns the manifest: file_name, kind ('table', 'log', 'metadata'), n_rows.
    """
    out = []
    for name, df in tables.items():
        out.append((f"{name}.csv", "table", write_table_csv(df, fs.join(folder, f"{name}.csv"))))
    for name, lines in logs.items():
        out.append((f"{name}.txt", "log", write_log(spark, lines, fs.join(folder, f"{name}.txt"))))
    meta = metadata_table(spark, settings, versions)
    out.append(("metadata.csv", "metadata", write_table_csv(meta, fs.join(folder, "metadata.csv"))))
    return spark.createDataFrame(out, MANIFEST_SCHEMA)


def sending_file_name(object_name: str, participant: str, catalog: Mapping[str, str]) -> str:
    template = catalog.get(object_name)
    if template is None:
        return f"{object_name}.csv"
    return template.replace(PLACEHOLDER, participant).lower()


def write_sending_bundle(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    participant: str,
    catalog: Sequence[tuple[str, str]],
) -> DataFrame:
    """Write only the tables, each under its file name in `catalog` (table name, file name
    with PLACEHOLDER for the participant) or else its own name; logs are not sent.

    Returns object_name, file_name, n_rows per written table.
    """
    names = dict(catalog)
    out = []
    for name, df in tables.items():
        file_name = sending_file_name(name, participant, names)
        out.append((name, file_name, write_table_csv(df, fs.join(folder, file_name))))
    return spark.createDataFrame(out, "object_name string, file_name string, n_rows long")


def read_bundle(
    spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType] | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Read a bundle back: (tables by name, logs by name).

    A table with a known schema is read with it; others have their types inferred
    (integers as integers, decimals as doubles). Empty fields are NULL.
    """
    schemas = schemas or {}
    tables, logs = {}, {}
    for entry in fs.list_names(spark, folder):
        path = fs.join(folder, entry)
        if entry.endswith(".csv"):
            name = entry[: -len(".csv")]
            reader = spark.read.option("sep", ";").option("header", True).option("nullValue", "")
            reader = reader.schema(schemas[name]) if name in schemas else reader.option("inferSchema", True)
            tables[name] = reader.csv(path)
        elif entry.endswith(".txt"):
            logs[entry[: -len(".txt")]] = spark.read.text(path)
    return tables, logs


def bundle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bundle member: name, kind, n_rows, n_columns (NULL for logs)."""
    tables, logs = read_bundle(spark, folder)
    rows = [(n, "table", df.count(), len(df.columns)) for n, df in tables.items()]
    rows += [(n, "log", df.count(), None) for n, df in logs.items()]
    return spark.createDataFrame(rows, "name string, kind string, n_rows long, n_columns int")


def publish(spark: SparkSession, root: str, version: str, write) -> str:
    """Store a release under `<root>/v<version>`, refusing an existing version.

    `write(folder)` writes the release into a fresh staging folder.  Then the publisher
    claims the version by creating `<root>/.claims/v<version>`, which only one can do, and
    moves the folder into place.  So a version is either absent or complete, and of several
    publishers at the same moment one stores its release while the others change nothing.
    Returns 'published' or 'refused'.  A publisher that is stopped after its claim leaves the
    version taken and its release in the staging folder.
    """
    target, claim = fs.join(root, f"v{version}"), fs.join(root, ".claims", f"v{version}")
    if fs.exists(spark, target) or fs.exists(spark, claim):
        return "refused"
    staging = fs.join(root, f".staging-v{version}-{uuid.uuid4().hex}")
    write(staging)
    if not fs.create_new(spark, claim):
        return "refused"
    if not fs.rename(spark, staging, target):
        raise RuntimeError(f"could not move the release from {staging} to {target}")
    return "published"
