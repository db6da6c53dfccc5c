from pyspark.sql import functions as F

from epitables.llm.components import connected_components
from epitables.llm.frames import gathered, key_bits, may_be_in


def test_key_bitmap_loses_no_row_with_a_key(spark):
    """Every row with a key stays, with negative hashes and clashing names too; few others do."""
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("a"), F.lit("x").alias("page_0"))
    rows = rows.withColumn("b", F.when(F.col("id") % 2 == 0, F.xxhash64(-F.col("id") - 1)))
    keys = rows.where("id % 10 = 0").select(F.when(F.col("id") % 20 == 0, F.col("a")).otherwise(F.col("b")).alias("key"))
    found = may_be_in(rows, ["a", "b"], key_bits(keys))
    assert found.columns == rows.columns
    left = {r.id for r in found.collect()}
    assert left >= set(range(0, 20_000, 10)) and len(left) < 2 * 2_000


def test_key_bitmap_without_keys(spark):
    rows = spark.createDataFrame([(1,), (-1,), (None,)], "a long")
    assert may_be_in(rows, ["a"], key_bits(rows.where("false"))).count() == 0


def test_small_tables_need_no_shuffle(spark):
    numbers = gathered(spark.range(1000, numPartitions=7).repartition(5, "id"))
    assert numbers.rdd.getNumPartitions() == 1 and numbers.count() == 1000
    plan = numbers.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    texts = gathered(spark.range(5000, numPartitions=7).select(F.col("id").cast("string").alias("text")))
    assert texts.rdd.getNumPartitions() == 3 and texts.distinct().count() == 5000
    assert gathered(spark.range(9).where("id < 0")).count() == gathered(spark.createDataFrame([], "a long")).count() == 0


def test_components_of_few_links_stay_in_one_partition(spark):
    links = spark.range(40, numPartitions=8).select("id", (F.col("id") + 2).alias("next"))
    found = connected_components(links.repartition(8, "id"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, i % 2) for i in range(42)}
    assert found.rdd.getNumPartitions() <= 2
