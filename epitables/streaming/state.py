"""State store choice for the streaming jobs.

The de-duplication state of a registry stream holds one key per record ever seen,
since a record may be registered again years later. The default state store keeps
all of it in executor memory; RocksDB keeps it on local disk with the checkpoint
as the durable copy, so the state can grow with the registry.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> str:
    """Use the RocksDB state store unless the session names a provider; returns the one in use.

    A query keeps the provider it started with, so the choice is made before the
    first start and stays the same across restarts of the same checkpoint.
    """
    chosen = spark.conf.get(PROVIDER_KEY, None)
    if chosen is None:
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
        chosen = ROCKSDB_PROVIDER
    return chosen
