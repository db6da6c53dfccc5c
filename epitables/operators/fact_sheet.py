"""One line per cancer entity and sex with the figures that a national fact sheet shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.functions.columns import count_if

KEYS = ["entity", "sex"]
# Age groups up to 74 years, whose rates make the cumulative risk; each spans five years.
RISK_AGEGROUPS = 15
GROUP_YEARS = 5


def log_linear_change(rate: Column, year: Column, n_years: int) -> Column:
    """Yearly change in percent by a least-squares line through the logarithms of `n_years`
    rates; NULL when one of them is missing or 0.  An aggregate."""
    slope = F.regr_slope(F.log(F.when(rate > 0, rate)), year.cast("double"))
    return F.when(count_if(rate > 0) == n_years, 100 * (F.exp(slope) - 1))


def cumulative_risk(rate_sum: Column) -> Column:
    """Chance in percent of a diagnosis before age 75, from the yearly rates per 100,000 of the
    five-year age groups, summed."""
    return 100 * (1 - F.exp(-GROUP_YEARS * rate_sum / 100_000))


def fact_sheet(
    incidence: DataFrame, mortality: DataFrame, adjusted: DataFrame, prevalent: DataFrame, survival: DataFrame,
    entity_labels: DataFrame, last_year: int, all_sites: int = 990, recent: int = 5, trend: int = 10,
) -> DataFrame:
    """Combine national tables into a fact sheet.

    `incidence` and `mortality` have counts and rates by year, sex, age group and entity;
    `adjusted` has `incidence_adjusted` and `mortality_adjusted` by year, sex and entity;
    `prevalent` and `survival` have `prevalent_patients` and `net_survival_5` by sex and
    entity.  Means are over the last `recent` years, the trend over the last `trend`.  A NULL
    among the values used gives NULL.
    """

    def latest(table: DataFrame, years: int) -> DataFrame:
        return table.where(F.col("year").between(last_year - years + 1, last_year))

    def mean(column: str) -> Column:
        return F.when(F.count(column) == recent, F.avg(column)).alias(column)

    rate = F.when(F.col("agegroup") <= RISK_AGEGROUPS, F.col("incidence"))
    cases = latest(incidence, recent).groupBy(*KEYS).agg(
        (F.sum("cancer_record_count") / recent).alias("new_cases"),
        F.when(F.count(rate) == RISK_AGEGROUPS * recent, cumulative_risk(F.sum(rate) / recent)).alias("cumulative_risk"),
    )
    deaths = latest(mortality, recent).groupBy(*KEYS).agg((F.sum("cancer_death_count") / recent).alias("deaths"))
    means = latest(adjusted, recent).groupBy(*KEYS).agg(mean("incidence_adjusted"), mean("mortality_adjusted"))
    change = log_linear_change(F.col("incidence_adjusted"), F.col("year"), trend)
    trends = latest(adjusted, trend).groupBy(*KEYS).agg(change.alias("annual_change"))
    whole = cases.where(F.col("entity") == all_sites).select("sex", F.col("new_cases").alias("all_cases"))

    out = entity_labels.select("entity", "label").dropDuplicates(["entity"]).join(cases, "entity")
    for table in (deaths, means, trends, prevalent, survival):
        out = out.join(table, KEYS, "left")
    share = 100 * F.col("new_cases") / F.when(F.col("all_cases") > 0, F.col("all_cases"))
    return out.join(whole, "sex", "left").select(
        "entity", "sex", "label", "new_cases", "deaths", share.alias("share_of_all"), "incidence_adjusted", "mortality_adjusted",
        "cumulative_risk", "annual_change", "prevalent_patients", "net_survival_5",
    )
