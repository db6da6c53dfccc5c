"""Data-quality tables: deaths per period, general incidence quality, exclusion
profile and survival-data quality.

Each table needs several conditional counts over the same strata. They are fused
into one aggregate of `count_if` columns, so the records are scanned and shuffled
once per table, not once per indicator.

The tables take their strata from `by`: `entity` and any of `sex`, `period_5`, `yoi`,
`agegroup` and `region`. `subset` is a condition that the counted records meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import count_if, in_set_or_null, percentage, period_start, share_ratio
from epitables.operators import strata
from epitables.operators.counts import prepare_records

QUALITY_KEYS = ["sex", "period_5", "entity", "region"]
SURVIVAL_QUALITY_KEYS = ["sex", "period_5", "entity"]


def deaths_by_period(death_counts: DataFrame, settings: Settings, by: Sequence[str] = QUALITY_KEYS) -> DataFrame:
    """Delivered cancer deaths summed into five-year periods by sex, entity and region.

    Years before the first period are dropped; years after the last period start fall
    into the last period. Rows outside the sex and region level space are dropped and
    age groups are summed over; rows repeating a stratum are added. `by` may name other
    strata, `yoi` being the year of death; without `region`, the national rows count.
    """
    regions = list(settings.regions) if "region" in by else [settings.top_region]
    df = death_counts.where(F.col("sex").isin(list(settings.sexes)) & F.col("region").isin(regions))
    df = df.withColumn("period_5", period_start(F.col("year"), settings.period_starts)).withColumn("yoi", F.col("year"))
    if "period_5" in by:
        df = df.where(F.col("period_5").isNotNull())
    return df.groupBy(*by).agg(F.sum("cancer_death_count").cast("long").alias("cancer_death_count"))


def quality_grid(spark: SparkSession, entity_labels: DataFrame, settings: Settings, by: Sequence[str]) -> DataFrame:
    """Every combination of the allowed levels of `by`, for all labelled entities.  By year of
    diagnosis, sub-regions begin with the first year that is published by region."""
    levels = {
        "sex": settings.sexes,
        "period_5": settings.period_starts,
        "yoi": strata.year_range(*settings.incidence_years),
        "agegroup": settings.agegroups,
        "region": settings.regions,
    }
    if "entity" not in by or not set(by) <= {"entity", *levels}:
        raise ValueError(f"quality tables are by entity and any of {', '.join(levels)}; got {', '.join(by)}")
    grid = strata.level_grid(spark, {c: levels[c] for c in by if c != "entity"}, base=strata.entity_dimension(entity_labels))
    if {"yoi", "region"} <= set(by):
        grid = strata.drop_early_regional(grid, "yoi", settings.first_year_region, settings)
    return grid


def general_quality(
    spark: SparkSession,
    records: DataFrame,
    death_counts: DataFrame,
    entity_labels: DataFrame,
    settings: Settings,
    by: Sequence[str] = QUALITY_KEYS,
    subset: Column | None = None,
) -> DataFrame:
    """Included cases, percent microscopically verified, percent death certificate
    only, cancer deaths and the mortality-to-incidence ratio per sex, period, entity
    and region (top region = whole country, as delivered for deaths). Deaths are
    delivered as counts, so `subset` does not apply to them."""
    grid = quality_grid(spark, entity_labels, settings, by)
    records = records if subset is None else records.where(subset)
    df = prepare_records(records, by, settings, extra=["bod"])
    agg = strata.aggregate_with_national_total(
        df,
        by,
        [
            F.count(F.lit(1)).alias("no_cases_included"),
            count_if(F.col("bod").isin(list(settings.bod_verified))).alias("_mv"),
            count_if(F.col("bod").isin(list(settings.bod_dco))).alias("_dco"),
        ],
        settings,
    )
    out = strata.zero_fill(grid, agg, by, {"no_cases_included": 0, "_mv": 0, "_dco": 0})
    deaths = deaths_by_period(death_counts, settings, by)
    out = out.join(deaths, by, "left").withColumn(
        "cancer_death_count", F.coalesce(F.col("cancer_death_count"), F.lit(0).cast("long"))
    )
    n = F.col("no_cases_included")
    return out.select(
        *by,
        n.cast("long").alias("no_cases_included"),
        percentage(F.col("_mv"), n).alias("pct_mv"),
        percentage(F.col("_dco"), n).alias("pct_dco"),
        F.col("cancer_death_count"),
        share_ratio(F.col("cancer_death_count"), n, 4, 0.0).alias("ratio_mi"),
    )


EXCLUSION_REASONS = [
    ("pct_missing_icd10", "excl_imp_icd10conversion"),
    ("pct_missing_entity", "excl_imp_entitymissing"),
    ("pct_benign_insitu", "excl_imp_benign"),
    ("pct_multiple_primary", "excl_imp_duplicate"),
]


def exclusion_quality(
    spark: SparkSession, records: DataFrame, entity_labels: DataFrame, settings: Settings,
    by: Sequence[str] = QUALITY_KEYS, subset: Column | None = None,
) -> DataFrame:
    """All cases, included cases and the percentage excluded for each reason, per sex,
    period, entity and region. Percentages are shares of all cases; reasons overlap."""
    grid = quality_grid(spark, entity_labels, settings, by)
    records = records if subset is None else records.where(subset)
    flags = [flag for _, flag in EXCLUSION_REASONS]
    df = prepare_records(records, by, settings, extra=["excl_imp_total", *flags], included=False)
    aggs = [
        F.count(F.lit(1)).alias("no_cases_original"),
        count_if(F.col("excl_imp_total") == 0).alias("no_cases_included"),
    ] + [count_if(F.col(flag) == 1).alias(f"_{flag}") for flag in flags]
    agg = strata.aggregate_with_national_total(df, by, aggs, settings)
    fill = {"no_cases_original": 0, "no_cases_included": 0, **{f"_{flag}": 0 for flag in flags}}
    out = strata.zero_fill(grid, agg, by, fill)
    n = F.col("no_cases_original")
    return out.select(
        *by,
        F.col("no_cases_original").cast("long"),
        F.col("no_cases_included").cast("long"),
        percentage(F.col("no_cases_included"), n).alias("pct_cases_included"),
        *[percentage(F.col(f"_{flag}"), n).alias(name) for name, flag in EXCLUSION_REASONS],
    )


SURVIVAL_REASONS = [
    ("percentage_excl_surv_age", "excl_surv_age"),
    ("percentage_excl_surv_dco", "excl_surv_dco"),
    ("percentage_excl_surv_autopsy", "excl_surv_autopsy"),
    ("percentage_excl_surv_negativefou", "excl_surv_negativefou"),
    ("percentage_excl_surv_multiple", "excluded_multiple"),
]


def survival_quality(
    spark: SparkSession, records: DataFrame, entity_labels: DataFrame, settings: Settings,
    by: Sequence[str] = SURVIVAL_QUALITY_KEYS, subset: Column | None = None,
) -> DataFrame:
    """Records, records usable for survival and the percentage excluded per reason,
    per sex, period and entity, over all delivered records."""
    grid = quality_grid(spark, entity_labels, settings, by)
    records = records if subset is None else records.where(subset)
    flags = [flag for _, flag in SURVIVAL_REASONS]
    df = prepare_records(
        records, by, settings, extra=["excl_surv_total", *flags], included=False
    )
    not_reported = in_set_or_null(F.col("entity_level_10"), [settings.not_reported_entity])
    aggs = [
        F.count(F.lit(1)).alias("cancer_record_count"),
        count_if(F.col("excl_surv_total") == 0).alias("cancer_record_count_included"),
        *[count_if(F.col(flag) == 1).alias(f"_{flag}") for flag in flags],
        count_if(not_reported).alias("_not_reported"),
    ]
    agg = strata.aggregate_with_national_total(df, by, aggs, settings)
    fill = {"cancer_record_count": 0, "cancer_record_count_included": 0, "_not_reported": 0,
            **{f"_{flag}": 0 for flag in flags}}
    out = strata.zero_fill(grid, agg, by, fill)
    n = F.col("cancer_record_count")
    return out.select(
        *by,
        F.col("cancer_record_count").cast("long"),
        F.col("cancer_record_count_included").cast("long"),
        percentage(F.col("cancer_record_count_included"), n).alias("percentage_included"),
        *[percentage(F.col(f"_{flag}"), n).alias(name) for name, flag in SURVIVAL_REASONS],
        percentage(F.col("_not_reported"), n).alias("percentage_not_reported"),
    )


def death_top_region_check(death_counts: DataFrame, settings: Settings) -> DataFrame:
    """Strata whose delivered national death count differs from the sum of its sub-regions.

    One aggregation per (year, sex, agegroup, entity) with conditional sums; rows that
    repeat a full key are simply added, as summing them first would do.
    """
    keys = ["year", "sex", "agegroup", "entity"]
    df = death_counts.where(F.col("region").isin(list(settings.regions)))
    top = F.col("region") == F.lit(settings.top_region)
    agg = df.groupBy(*keys).agg(
        F.sum(F.when(top, F.col("cancer_death_count")).otherwise(F.lit(0))).cast("long").alias("national"),
        F.sum(F.when(~top, F.col("cancer_death_count")).otherwise(F.lit(0))).cast("long").alias("subregional"),
    )
    return agg.where(~F.col("national").eqNullSafe(F.col("subregional")))


def mortality_incidence_trend(
    spark: SparkSession, records: DataFrame, death_counts: DataFrame, entity_labels: DataFrame, settings: Settings
) -> DataFrame:
    """National yearly deaths over included new cases per entity."""
    keys = ["year", "entity"]
    cases = (
        prepare_records(records, ["yoi", "entity"], settings)
        .groupBy(F.col("yoi").alias("year"), "entity")
        .agg(F.count(F.lit(1)).alias("no_cases_included"))
    )
    deaths = (
        death_counts.where(F.col("region") == F.lit(settings.top_region))
        .groupBy("year", "entity")
        .agg(F.sum("cancer_death_count").cast("long").alias("cancer_death_count"))
    )
    grid = strata.level_grid(
        spark, {"year": strata.year_range(*settings.incidence_years)}, base=strata.entity_dimension(entity_labels)
    )
    out = strata.zero_fill(grid, cases, keys, {"no_cases_included": 0})
    out = strata.zero_fill(out, deaths, keys, {"cancer_death_count": 0})
    return out.select(
        *keys,
        F.col("no_cases_included").cast("long"),
        F.col("cancer_death_count").cast("long"),
        share_ratio(F.col("cancer_death_count"), F.col("no_cases_included"), 4, 0.0).alias("ratio_mi"),
    )
