import pytest
from pyspark.sql import functions as F
from epitables.operators import validate
from epitables.sources import bundle


def test_projection_with_missing_and_extra_columns(spark, sf001):
    pop = spark.read.parquet(f"{sf001}/population_midyear.parquet")
    proj = spark.read.parquet(f"{sf001}/population_projection.parquet")
    extra = validate.projection_check(proj.withColumn("x", F.lit(1)), pop).first()
    assert extra["columns_ok"] is False
    missing = validate.projection_check(proj.drop("age"), pop).first()
    assert missing["columns_ok"] is False
    gap = validate.projection_check(proj.withColumn("year", F.col("year") + 1), pop).first()
    assert gap["years_ok"] is False
    none = validate.projection_check(None, pop).first()
    assert none["columns_ok"] is False and none["years_ok"] is None


def test_value_check_counts_bad_rows(spark):
    df = spark.createDataFrame([(1, 5, 50.0), (2, -1, 101.0), (3, None, None)], "k int, n long, pct_x double")
    rows = {r["column_name"]: r["n_bad"] for r in validate.value_check({"t": df}, {"t": ["n"]}).collect()}
    assert rows == {"n": 2, "pct_x": 1}


def test_assert_valid_blocks(spark):
    report = spark.createDataFrame(
        [("a", "repeated_row", 3), ("b", "bad_flag", 0)], "table_name string, rule string, n_violations long"
    )
    validate.assert_valid(report)
    bad = spark.createDataFrame([("b", "bad_flag", 2)], "table_name string, rule string, n_violations long")
    with pytest.raises(validate.ValidationError):
        validate.assert_valid(bad)


def test_projection_without_a_year(spark):
    population = spark.createDataFrame([(2022,)], "year int")
    projection = spark.createDataFrame([(1, 2.0)], "age int, pop_midyear double")
    row = validate.projection_check(projection, population).first()
    assert row.columns_ok is False and row.first_projection_year is None


def test_sending_names_come_from_the_catalog():
    catalog = {"cases": f"Cases_{bundle.PLACEHOLDER}.csv"}
    assert bundle.sending_file_name("cases", "North", catalog) == "cases_north.csv"
    assert bundle.sending_file_name("deaths", "North", catalog) == "deaths.csv"
