"""Shared helpers for the jobs: default settings, input loading and work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from epitables.config import Settings
from epitables.session import ensure_checkpoint_dir
from epitables.sources import fs
from epitables.sources.tables import read_table, write_table

# Settings of the release the jobs compute: incidence 1990-2022, regional split
# from 2000, prevalence observed 2003-2022 and regionally from 2010.
SETTINGS = Settings()

# Registration cut-off of the previous release, used to rebuild it from the records.
PREVIOUS_RELEASE_CUTOFF = "2022-01-01 00:00:00"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for files a job writes, under the cluster's shared checkpoint folder.

    The checkpoint folder (`spark.checkpoint.dir`) is shared storage every executor
    can reach, so written tables survive lost executors. Each call gets a new
    sub-folder, so reruns never mix files of two runs.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "epitables", purpose, uuid.uuid4().hex)


def written_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` as the table `name` in a fresh folder under the shared checkpoint
    folder and return the written table, so callers get the stored result."""
    return write_table(spark, df, fs.join(work_folder(spark, "tables"), name))
