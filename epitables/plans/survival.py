"""Net-survival tables of a release: estimates per diagnosis period, standardised over age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import period_start
from epitables.operators import strata, survival
from epitables.sources import fs
from epitables.sources.tables import write_table

# Last calendar year of the life table; later years use it.
LIFE_TABLE_LAST_YEAR = 2023
# Years of diagnosis per period, and the first year of each period.
PERIODS = {5: (1993, 1998, 2003, 2008, 2013, 2018), 10: (1993, 2003, 2013)}
# Years since diagnosis that are published.
HORIZONS = (5, 10)
AGE_GROUPS = (1, 2, 3, 4, 5)

# The survival tables of a release: name, whether standardised over age, years since
# diagnosis and years of diagnosis per period.
SURVIVAL_TABLES = {
    f"survival_statistics_{kind}_survivaltime_{years:02d}_period_{width:02d}": (kind == "agestandardised", years, width)
    for kind in ("agestandardised", "agespecific")
    for years in HORIZONS
    for width in PERIODS
}


def patients_by_period(records: DataFrame, width: int, settings: Settings) -> DataFrame:
    """Survival patients, one row for each entity they have, with their `period`."""
    return survival.entity_patients(records, list(settings.entity_level_columns), PERIODS[width])


def estimates_by_width(
    spark: SparkSession, records: DataFrame, life_table: DataFrame, settings: Settings, work: str
) -> dict[int, tuple[DataFrame, DataFrame]]:
    """For each width of period, the estimates by age and the standard weights.

    Repeated records are sorted out once, into a narrow table below `work` with one row per
    patient, from which both widths are estimated; the estimates are stored there as well, so
    tables built from them don't compute them again."""
    levels = list(settings.entity_level_columns)
    cohort = survival.survival_cohort(records, [c for c in levels if c != "entity_level_30"])
    cohort = cohort.select("sex", "yoi", "age", "agegroup_icss", "weights_icss", "follow_up_days", "dead", *levels)
    cohort = write_table(spark, cohort, fs.join(work, "survival_cohort"))
    patients = cohort.withColumn("entity", F.explode(strata.entity_array(levels)))
    weights = write_table(spark, standard_weights(patients), fs.join(work, "standard_weights"))
    found = {}
    for width, starts in PERIODS.items():
        placed = patients.withColumn("period", period_start(F.col("yoi"), starts, width=width))
        found[width] = write_table(spark, estimates_by_age(placed, life_table), fs.join(work, f"survival_{width}")), weights
    return found


def standard_weights(patients: DataFrame) -> DataFrame:
    """The standard weight of each entity's age groups, as the records carry them."""
    weighted = patients.where(F.col("agegroup_icss").isNotNull() & F.col("weights_icss").isNotNull())
    return weighted.groupBy("entity", "agegroup_icss").agg(F.max("weights_icss").alias("weight"))


def estimates_by_age(patients: DataFrame, life_table: DataFrame, years: int = max(HORIZONS)) -> DataFrame:
    """Net survival after each year up to `years`, by sex, entity, period and age group.  An
    estimate doesn't depend on how far follow-up goes on, so one table serves all horizons."""
    known = patients.where(F.col("period").isNotNull() & F.col("agegroup_icss").isNotNull())
    return survival.net_survival(known, life_table, ["sex", "entity", "period", "agegroup_icss"], years, LIFE_TABLE_LAST_YEAR)


def survival_table(
    spark: SparkSession, by_age: DataFrame, weights: DataFrame, entity_labels: DataFrame, settings: Settings,
    standardised: bool, years: int, width: int,
) -> DataFrame:
    """One published table: `cns` for every sex, entity and period, and age group unless
    `standardised`.  NULL where there is no estimate."""
    keys = ["sex", "entity", "period"]
    levels = {"sex": settings.sexes, "period": PERIODS[width]}
    if standardised:
        found = survival.standardise(by_age, weights, keys).withColumnRenamed("cns_standardised", "cns")
    else:
        found, keys, levels = by_age, [*keys, "agegroup_icss"], {**levels, "agegroup_icss": AGE_GROUPS}
    grid = strata.level_grid(spark, levels, base=strata.entity_dimension(entity_labels))
    found = found.where(F.col("year_since_diagnosis") == years).select(*keys, "cns")
    return grid.join(found, keys, "left").select(*keys, "cns").orderBy(*keys)
