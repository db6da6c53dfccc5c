"""Input and output checks.

Every rule is a count of violating rows computed by an aggregate, never by
collecting rows. A report has one row per rule, zero when clean, so a release can
stop before any statistic runs and a maintainer sees every problem at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import count_if
from epitables.operators import strata

REPORT_COLUMNS = ["table_name", "rule", "n_violations"]


class ValidationError(ValueError):
    """Raised when a blocking rule has violations."""


def _rule(df: DataFrame, table: str, rule: str, n: Column) -> DataFrame:
    return df.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_violations"
    )


def _flag(df: DataFrame, table: str, rule: str, bad: Column) -> DataFrame:
    return _rule(df, table, rule, count_if(F.coalesce(bad, F.lit(True))))


def missing_cells(spark: SparkSession, df: DataFrame, dims: Mapping[str, Sequence], table: str) -> DataFrame:
    """Cells of the level grid with no row in `df`."""
    grid = strata.level_grid(spark, dims)
    present = df.select(*dims.keys()).dropDuplicates()
    missing = grid.join(present, list(dims.keys()), "left_anti")
    return _rule(missing, table, "missing_cell", F.count(F.lit(1)))


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Rows whose key occurs in another row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _rule(per_key, table, "duplicate_key", F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)))


def repeated_rows(df: DataFrame, key: str, table: str) -> DataFrame:
    """Rows beyond the first per key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return _rule(per_key, table, "repeated_row", F.sum(F.col("_n") - 1))


def in_range(col: Column, lo: int, hi: int) -> Column:
    return col.between(lo, hi)


def release_input_report(spark: SparkSession, inputs: Mapping[str, DataFrame], settings: Settings, max_age: int = 99) -> DataFrame:
    """Violations per rule of the release inputs against their level spaces and keys.

    `inputs` maps table names to tables; those missing are not checked.  The rules of
    death_counts need entity_labels as well."""
    years = strata.year_range(*settings.incidence_years)
    parts = []
    if "death_counts" in inputs:
        death_counts = inputs["death_counts"]
        entities = strata.entity_dimension(inputs["entity_labels"]).withColumn("_known", F.lit(True))
        outside = ~(
            in_range(F.col("year"), *settings.incidence_years)
            & F.col("sex").isin(list(settings.sexes))
            & F.col("region").isin(list(settings.regions))
            & F.col("agegroup").isin(list(settings.agegroups))
            & F.col("_known").isNotNull()
        )
        parts += [
            duplicate_key_rows(death_counts, ["year", "sex", "region", "agegroup", "entity"], "death_counts"),
            _flag(death_counts.join(entities, "entity", "left"), "death_counts", "outside_level_space", outside),
            _flag(death_counts, "death_counts", "negative_count", F.col("cancer_death_count") < 0),
        ]
    if "population_midyear" in inputs:
        population = inputs["population_midyear"]
        levels = {"year": years, "sex": settings.sexes, "region": settings.regions, "agegroup": settings.agegroups}
        parts += [
            missing_cells(spark, population, levels, "population_midyear"),
            _flag(population, "population_midyear", "bad_size", ~(F.col("pop_midyear") > 0)),
        ]
    if "life_table" in inputs:
        life_table = inputs["life_table"]
        parts += [
            missing_cells(spark, life_table, {"year": years, "sex": settings.sexes, "age": list(range(0, max_age + 1))}, "life_table"),
            _flag(life_table, "life_table", "bad_probability", ~F.col("survival_probability").between(0.0, 1.0)),
        ]
    if "tumour_records" in inputs:
        records = inputs["tumour_records"]
        flags = [c for c in records.columns if c.startswith("excl")]
        bad_flag = F.lit(False)
        for c in flags:
            bad_flag = bad_flag | ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))
        parts += [
            repeated_rows(records, "record_id", "tumour_records"),
            _flag(records.select(*flags), "tumour_records", "bad_flag", bad_flag),
        ]
    return reduce(DataFrame.unionByName, parts)


def assert_valid(report: DataFrame, allowed: Sequence[str] = ("repeated_row",)) -> None:
    """Raise when any rule other than `allowed` has violations (one small action)."""
    bad = report.where((F.col("n_violations") > 0) & ~F.col("rule").isin(list(allowed))).collect()
    if bad:
        raise ValidationError(
            "; ".join(f"{r['table_name']}.{r['rule']}: {r['n_violations']}" for r in bad)
        )


def value_check(tables: Mapping[str, DataFrame], count_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows per table and column breaking the output rules: counts must be non-NULL and
    non-negative; `pct_*` and `percentage_*` columns NULL or within 0-100."""
    parts = []
    for name, df in tables.items():
        checks = []
        for c in count_columns.get(name, ()):
            checks.append((c, F.col(c).isNull() | (F.col(c) < 0)))
        for c in df.columns:
            if c.startswith("pct_") or c.startswith("percentage_"):
                checks.append((c, F.col(c).isNotNull() & ~F.col(c).between(0.0, 100.0)))
        if not checks:
            continue
        agg = df.agg(*[count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
        rows = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_bad")) for i, (c, _) in enumerate(checks)])
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_value_examples(df: DataFrame, keys: Sequence[str], column: str, lo: float, hi: float, n: int = 5) -> DataFrame:
    """The first `n` rows, ordered by `keys`, whose `column` lies outside [lo, hi]."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).between(lo, hi))
    return bad.select(*keys, column).orderBy(*keys).limit(n)


def projection_check(projection: DataFrame | None, population: DataFrame,
                     expected: Sequence[str] = ("year", "sex", "age", "region", "pop_midyear")) -> DataFrame:
    """One row: exact projection columns, first projected year, last population year,
    and whether the projection starts right after the population."""
    spark = population.sparkSession
    if projection is None or "year" not in projection.columns:
        return spark.createDataFrame(
            [(False, None, None, None)],
            "columns_ok boolean, first_projection_year int, last_population_year int, years_ok boolean",
        )
    columns_ok = sorted(projection.columns) == sorted(expected)
    years = projection.select(F.col("year").cast("int").alias("y"), F.lit(True).alias("_p")).unionByName(
        population.select(F.col("year").cast("int").alias("y"), F.lit(False).alias("_p"))
    )
    agg = years.agg(
        F.min(F.when(F.col("_p"), F.col("y"))).alias("first_projection_year"),
        F.max(F.when(~F.col("_p"), F.col("y"))).alias("last_population_year"),
    )
    return agg.select(
        F.lit(columns_ok).alias("columns_ok"),
        "first_projection_year",
        "last_population_year",
        (F.col("first_projection_year") == F.col("last_population_year") + 1).alias("years_ok"),
    )
