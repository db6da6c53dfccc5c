"""Future cases: recent incidence applied to a projected population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.functions.columns import count_if
from epitables.operators.validate import ValidationError, projection_check

STRATA = ["sex", "region", "agegroup"]


def assert_projection_fits(projection: DataFrame, population: DataFrame) -> None:
    """Stop unless the projection has the declared columns and begins right after the
    observed population."""
    found = projection_check(projection, population).first()
    if not (found.columns_ok and found.years_ok):
        raise ValidationError(
            f"population projection: columns {', '.join(projection.columns)}; it begins in {found.first_projection_year}, "
            f"the population ends in {found.last_population_year}"
        )


def projected_cases(
    counts: DataFrame, population: DataFrame, projection: DataFrame, years: tuple[int, int], oldest: int = 18
) -> DataFrame:
    """New cases per projected year, sex, region and entity.

    The rate of an age group is its cases over its population, both summed over `years` of
    the incidence table `counts`, which has every entity in every cell.  `projected_cases` is NULL when an age group with people in
    it has no rate.  `mean_recent_cases` is the yearly mean over `years`."""
    recent = [counts.where(F.col("yoi").between(*years)), population.where(F.col("year").between(*years))]
    cases = recent[0].groupBy(*STRATA, "entity").agg(F.sum("cancer_record_count").alias("cases"))
    people = recent[1].groupBy(*STRATA).agg(F.sum("pop_midyear").alias("people"))
    means = cases.groupBy("sex", "region", "entity").agg((F.sum("cases") / (years[1] - years[0] + 1)).alias("mean_recent_cases"))

    group = F.least(F.floor(F.col("age") / 5) + 1, F.lit(oldest)).cast("int").alias("agegroup")
    future = projection.groupBy("year", "sex", "region", group).agg(F.sum("pop_midyear").alias("future"))
    cells = future.join(people, STRATA, "left").join(cases, STRATA)
    expected = F.col("future") * F.col("cases") / F.when(F.col("people") > 0, F.col("people"))
    out = cells.groupBy("year", "sex", "region", "entity").agg(
        F.when(count_if(expected.isNull() & (F.col("future") > 0)) == 0, F.coalesce(F.sum(expected), F.lit(0.0))).alias("projected_cases"),
        F.sum("future").alias("projected_population"),
    )
    out = out.join(means, ["sex", "region", "entity"])
    return out.select("year", "sex", "region", "entity", "projected_cases", "projected_population", "mean_recent_cases")
