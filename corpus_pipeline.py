"""From raw documents to a sharded training mix, one written table per stage."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.llm import decontaminate, minhash, mixing, sharding, toxicity
from epitables.llm.queries import N_SHARDS, TOXIC_FROM, table
from epitables.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, does not call toxic."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near-duplicates."""
    return minhash.first_of_each_group(docs, minhash.Settings(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word window of the benchmark."""
    return decontaminate.clean_documents(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources at their target weights, documents repeated where a source is short."""
    return mixing.mixed_documents(docs, mixing.WEIGHTS)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return sharding.sharded(docs, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is written below the shared
    checkpoint folder and read back, so a lost executor costs one stage at most."""
    folder = os.path.join(ensure_checkpoint_dir(spark), "corpus", uuid.uuid4().hex)

    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        path = os.path.join(folder, name.replace(" ", "_"))
        function(spark, docs, data_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, STAGES, table(spark, data_dir, "documents"))
