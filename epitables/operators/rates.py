"""Rates per 100,000: crude incidence and mortality from counts and mid-year
population, and age-adjusted rates with caller-given standard weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import count_if
from epitables.operators import strata

RATE_KEYS = ["year", "sex", "region", "agegroup", "entity"]
POP_KEYS = ["year", "sex", "region", "agegroup"]


def per_100k(count: Column, population: Column) -> Column:
    """100000 * count / population; NULL when the population is missing or 0."""
    return F.when(population > 0, F.lit(100000.0) * count.cast("double") / population)


def with_population(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Attach `pop_midyear` by year, sex, region and age group (NULL when missing)."""
    pop = population.select(*POP_KEYS, "pop_midyear")
    return counts.join(pop, POP_KEYS, "left")


def crude_rate(counts: DataFrame, population: DataFrame, count_col: str, rate_col: str) -> DataFrame:
    out = with_population(counts, population)
    return out.select(*RATE_KEYS, count_col, "pop_midyear", per_100k(F.col(count_col), F.col("pop_midyear")).alias(rate_col))


def death_count_grid(spark: SparkSession, death_counts: DataFrame, entity_labels: DataFrame, settings: Settings) -> DataFrame:
    """Delivered deaths summed per year, sex, region, age group and entity on the full
    mortality grid, zero when absent; rows outside the grid are ignored."""
    deaths = death_counts.groupBy(*RATE_KEYS).agg(F.sum("cancer_death_count").cast("long").alias("cancer_death_count"))
    grid = strata.level_grid(
        spark,
        {
            "year": strata.year_range(settings.first_year_mortality, settings.last_year_mortality),
            "sex": settings.sexes,
            "region": settings.regions,
            "agegroup": settings.agegroups,
        },
        base=strata.entity_dimension(entity_labels),
    )
    return strata.zero_fill(grid, deaths, RATE_KEYS, {"cancer_death_count": 0}).select(*RATE_KEYS, "cancer_death_count")


def weight_column(weights: Mapping[int, float], col: str = "agegroup") -> Column:
    """The standard weight of each row's age group, from a small caller mapping."""
    pairs = []
    for k, v in sorted(weights.items()):
        pairs += [F.lit(int(k)), F.lit(float(v))]
    return F.element_at(F.create_map(*pairs), F.col(col))


def standardised_rate(
    rates: DataFrame,
    weights: Mapping[int, float],
    rate_col: str,
    out_col: str,
    count_col: str | None = None,
    crude_col: str | None = None,
) -> DataFrame:
    """Weighted mean of age-specific rates per year, sex, region and entity.

    NULL when any weighted age group has a NULL rate or is absent. With `count_col`
    the crude rate over all age groups is added as `crude_col`.
    """
    keys = ["year", "sex", "region", "entity"]
    w = weight_column(weights)
    df = rates.where(F.col("agegroup").isin(list(weights)))
    aggs = [
        (F.sum(w * F.col(rate_col)) / F.sum(w)).alias("_adj"),
        count_if(F.col(rate_col).isNull()).alias("_missing"),
        F.countDistinct("agegroup").alias("_groups"),
    ]
    if count_col:
        aggs += [F.sum(count_col).alias("_n"), F.sum("pop_midyear").alias("_pop")]
    out = df.groupBy(*keys).agg(*aggs)
    adjusted = F.when((F.col("_missing") == 0) & (F.col("_groups") == len(weights)), F.col("_adj"))
    cols = [*keys, adjusted.alias(out_col)]
    if count_col:
        cols.append(per_100k(F.col("_n"), F.col("_pop")).alias(crude_col))
    return out.select(*cols)
