"""Regional rates, adjusted for age and sex together, set against the whole country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import count_if, period_start

PERIOD_YEARS = 5
# Standard errors that a region must be away from the country to be told apart from it.
CERTAINTY = 1.96


def standard_population(population: DataFrame, first_year: int, settings: Settings) -> DataFrame:
    """`weight` per sex and age group: the national population over a period, NULL where a year is missing."""
    years = F.col("year").between(first_year, first_year + PERIOD_YEARS - 1)
    national = population.where(years & (F.col("region") == settings.top_region))
    whole = F.when(F.count("pop_midyear") == PERIOD_YEARS, F.sum("pop_midyear"))
    return national.groupBy("sex", "agegroup").agg(whole.alias("weight"))


def regional_rates(cells: DataFrame, count_col: str, weights: DataFrame, periods: Sequence[int], settings: Settings) -> DataFrame:
    """Directly standardised rate per 100,000 of each period, region and entity, with its
    standard error, its ratio to the national rate and its `position` beside it.

    `cells` has `count_col` and `pop_midyear` by year, sex, region, agegroup and entity.  A
    stratum without people, or without a population in one of the years, leaves the rate NULL.
    """
    place = ["period", "region", "entity"]
    last_year = max(periods) + PERIOD_YEARS - 1
    cells = cells.where(F.col("year").between(min(periods), last_year))
    people = F.when(F.count("pop_midyear") == PERIOD_YEARS, F.sum("pop_midyear"))
    strata = cells.groupBy(period_start(F.col("year"), periods, PERIOD_YEARS).alias("period"), "region", "entity", "sex", "agegroup").agg(
        F.sum(count_col).alias("n"), people.alias("p")
    )
    n, p, w = F.col("n"), F.col("p"), F.col("weight")
    usable = F.coalesce((p > 0) & (w > 0), F.lit(False))
    whole = count_if(usable) == len(settings.sexes) * len(settings.agegroups)
    rated = strata.join(F.broadcast(weights), ["sex", "agegroup"], "left").groupBy(*place).agg(
        F.sum("n").alias("cases"),
        F.when(whole, 100000 * F.sum(F.when(usable, w * n / p)) / F.sum("weight")).alias("adjusted"),
        F.when(whole, 100000 * F.sqrt(F.sum(F.when(usable, w * w * n / (p * p)))) / F.sum("weight")).alias("standard_error"),
    )
    # The national rate is one of the few rows of its period and entity.
    national = rated.where(F.col("region") == settings.top_region).select("period", "entity", F.col("adjusted").alias("national"))
    out = rated.join(national, ["period", "entity"], "left")
    margin = CERTAINTY * F.col("standard_error")
    position = (
        F.when((F.col("adjusted") + margin + F.col("national")).isNull(), None)
        .when(F.col("adjusted") - margin > F.col("national"), "above")
        .when(F.col("adjusted") + margin < F.col("national"), "below")
        .otherwise("same")
    )
    return out.select(*place, "cases", "adjusted", "standard_error", F.try_divide("adjusted", "national").alias("ratio"), position.alias("position"))
