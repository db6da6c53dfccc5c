"""Year-based prevalence: people alive at a year end with an earlier diagnosis.

A subject counts in observation year y and follow-up window w (full years since
entry) when entry <= y < exit and y - entry < w; windows are cumulative. Entry and
strata come from the subject's earliest included record of the entity, and the exit
year of survivors still alive in the last incidence year is moved one year on, so
they count at that year's end.

Every subject is expanded into the observation years, and the cells are counted at once,
before any shuffle: there are no more of them than the level space and the calendar allow,
whereas intervals with their years of entry, exit and birth hardly ever repeat.  The
cumulative windows are conditional sums in the same aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import attained_agegroup
from epitables.operators import strata
from epitables.operators.counts import prepare_records
from epitables.operators.records import subset as restrict

COUNT = "prevalent_patient_count"
WINDOW_LABEL = "full_years_since_entry"


def survivor_exit_year(exit_year: Column, vit_sta: Column, last_year: int) -> Column:
    """Exit year, one year later for people alive at the end of the last incidence year."""
    return F.when((vit_sta == 1) & (exit_year == F.lit(last_year)), exit_year + 1).otherwise(exit_year)


def follow_up_per_subject(records: DataFrame, settings: Settings) -> DataFrame:
    """One follow-up interval per subject and entity from the earliest included record.

    The earliest record has the smallest yoi, then the smallest record_id.  Each record is
    repeated only for the entities that no earlier record of its subject has, so the records
    are moved and sorted once, before they are repeated, and nothing is grouped by entity.
    Repeated deliveries of a record are exact copies: the first leaves no entity to the
    others, so no separate de-duplication shuffle is needed.
    """
    levels = list(settings.entity_level_columns)
    order = ["yoi", "record_id", "sex", "region", "yob", "exit_year", "vit_sta"]
    df = prepare_records(records, [], settings, extra=["subject_id", *order, *levels], deduplicate=False)
    earlier = Window.partitionBy("subject_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Sets stay small, however many records a subject has.
    df = df.withColumn("_seen", F.concat(*[F.collect_set(c).over(earlier) for c in levels]))
    df = df.withColumns({c: F.when(~F.array_contains("_seen", F.col(c)), F.col(c)) for c in levels})
    return strata.explode_entities(df, levels).select(
        "subject_id",
        "entity",
        "record_id",
        F.col("yoi").alias("entry_year"),
        survivor_exit_year(F.col("exit_year"), F.col("vit_sta"), settings.last_year_incidence).alias("exit_year"),
        "sex",
        "region",
        "yob",
    )


def _window_index(years_since_entry: Column, settings: Settings) -> Column:
    """Position of the narrowest follow-up window holding `years_since_entry` full years
    (windows sorted by width); NULL beyond the widest window."""
    out = None
    for i, (w, _) in enumerate(sorted(settings.prevalence_windows)):
        cond = years_since_entry < F.lit(w)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def expand_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    observation_years: Sequence[int],
    entry: str = "entry_year",
    until: str = "last_year",
    count: str = "n",
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Expand counted intervals into (observation year, window) cells and sum them.

    Each row stands for `count` subjects who entered in `entry` and count in every
    observation year y with entry <= y <= until; in year y they belong to every
    window w with y - entry < w. Only the chosen observation years are generated.
    `derive` may add cell columns that depend on the observation year (the attained
    age group) before aggregating.

    Windows are cumulative, so a row is not repeated per window: its narrowest
    window is computed, and one aggregate sums, per window, the rows whose narrowest
    window is no wider. The per-window sums are then unpivoted into rows.
    """
    years = F.array(*[F.lit(y) for y in sorted(set(observation_years))])
    df = intervals.withColumn(
        "observation_year",
        F.explode(F.filter(years, lambda y: (y >= F.col(entry)) & (y <= F.col(until)))),
    )
    if derive is not None:
        df = derive(df)
    windows = sorted(settings.prevalence_windows)
    df = df.withColumn("_wi", _window_index(F.col("observation_year") - F.col(entry), settings))
    sums = [
        F.sum(F.when(F.col("_wi") <= F.lit(i), F.col(count)).otherwise(F.lit(0))).cast("long").alias(f"_w{i}")
        for i in range(len(windows))
    ]
    cells = df.where(F.col("_wi").isNotNull()).groupBy(*keys, "observation_year").agg(*sums)
    rows = F.inline(
        F.array(*[F.struct(F.lit(label).alias(WINDOW_LABEL), F.col(f"_w{i}").alias(COUNT))
                  for i, (_, label) in enumerate(windows)])
    )
    return cells.select(*keys, "observation_year", rows)


def prevalence_grid(
    spark: SparkSession,
    entity_labels: DataFrame,
    settings: Settings,
    dims: dict,
    observation_years: Sequence[int],
) -> DataFrame:
    full = dict(dims)
    full["observation_year"] = list(observation_years)
    full[WINDOW_LABEL] = [label for _, label in settings.prevalence_windows]
    return strata.level_grid(spark, full, base=strata.entity_dimension(entity_labels))


def prevalent_counts(
    spark: SparkSession,
    records: DataFrame,
    entity_labels: DataFrame,
    settings: Settings,
    by: Sequence[str] = ("sex", "region"),
    by_age: bool = False,
    observation_years: Sequence[int] | None = None,
    subset: Column | None = None,
    entities: Sequence[int] | None = None,
) -> DataFrame:
    """Prevalent patient counts per `by` strata, entity, observation year and window.

    `by` may hold sex and region (region: the top region counts every subject);
    `by_age` adds the attained age group in the observation year. Sub-region rows of
    years before the regional prevalence start are removed. `subset` limits the records that
    make someone a patient, so a later diagnosis outside it plays no part; `entities` limits
    the entities that are counted.
    """
    years = list(observation_years) if observation_years is not None else list(settings.prevalence_years)
    by = list(by)
    fu = follow_up_per_subject(restrict(records, subset), settings)
    fu = fu if entities is None else fu.where(F.col("entity").isin(list(entities)))
    fu = fu.where(F.col("exit_year").isNotNull())
    fu = fu.select("*", (F.col("exit_year") - 1).alias("last_year"), F.lit(1).alias("n"))
    out_keys = [*by, "agegroup", "entity"] if by_age else [*by, "entity"]

    def with_agegroup(df: DataFrame) -> DataFrame:
        age = attained_agegroup(F.col("observation_year"), F.col("yob"))
        return df.withColumn("agegroup", age).where(F.col("agegroup") >= 1)

    keys = [*out_keys, "observation_year", WINDOW_LABEL]
    expanded = expand_intervals(fu, out_keys, settings, years, derive=with_agegroup if by_age else None)
    counted = strata.aggregate_with_national_total(expanded, keys, [F.sum(COUNT).alias(COUNT)], settings)
    dims = {k: _dim_values(k, settings) for k in by}
    if by_age:
        dims["agegroup"] = settings.agegroups
    asked = strata.entity_dimension(entity_labels, entities)
    grid = prevalence_grid(spark, asked, settings, dims, years)
    if "region" in by and settings.has_sub_regions:
        grid = strata.drop_early_regional(grid, "observation_year", settings.first_year_regional_prevalence, settings)
    return strata.zero_fill(grid, counted, keys, {COUNT: 0}).select(*keys, COUNT)


def _dim_values(name: str, settings: Settings):
    return {"sex": settings.sexes, "region": settings.regions, "agegroup": settings.agegroups}[name]


def prevalent_counts_latest_diagnosis(
    spark: SparkSession,
    records: DataFrame,
    entity_labels: DataFrame,
    settings: Settings,
    observation_years: Sequence[int] | None = None,
) -> DataFrame:
    """National prevalence with the entry year taken as the latest diagnosis up to
    each observation year; the exit year still comes from the earliest record.

    Each diagnosis is the latest one from its own year until the year before the
    subject's next diagnosis of the entity, found with `lead` in a window per
    subject and entity, so every diagnosis becomes one interval with its own entry
    year and the intervals are counted and expanded as for first-diagnosis prevalence.
    """
    years = list(observation_years) if observation_years is not None else list(settings.prevalence_years)
    df = prepare_records(records, ["entity"], settings, extra=["subject_id", "yoi", "exit_year", "vit_sta"])
    w = Window.partitionBy("subject_id", "entity").orderBy("yoi", "record_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.select(
        "entity",
        F.col("yoi").alias("entry_year"),
        F.lead("yoi").over(w).alias("next_yoi"),
        F.first(
            F.struct(
                survivor_exit_year(F.col("exit_year"), F.col("vit_sta"), settings.last_year_incidence).alias("x")
            )
        ).over(whole)["x"].alias("exit_year"),
    ).where(F.col("exit_year").isNotNull())
    until = F.least(F.col("exit_year") - 1, F.coalesce(F.col("next_yoi") - 1, F.col("exit_year") - 1))
    counted = df.groupBy("entity", "entry_year", until.alias("last_year")).agg(F.count(F.lit(1)).alias("n"))
    expanded = expand_intervals(counted, ["entity"], settings, years)
    grid = prevalence_grid(spark, entity_labels, settings, {}, years)
    keys = ["entity", "observation_year", WINDOW_LABEL]
    return strata.zero_fill(grid, expanded, keys, {COUNT: 0}).select(*keys, COUNT)
