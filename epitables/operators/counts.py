"""Stratified record counts: the incidence table and its variants.

`count_records` counts distinct records per stratum. When `entity` is a stratum a
record counts once in each entity it belongs to (entities overlap, so counts never
add across entities); when `region` is a stratum the top region is the national
total; the result is zero-filled over its level grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.operators import strata
from epitables.operators.records import distinct_records, included_for_incidence, subset as apply_subset

COUNT = "cancer_record_count"


def prepare_records(
    records: DataFrame,
    by: Sequence[str],
    settings: Settings,
    extra: Sequence[str] = (),
    included: bool = True,
    deduplicate: bool = True,
) -> DataFrame:
    """Included, distinct records with the columns a stratification needs, exploded to
    one row per entity when `entity` is a stratum.

    `deduplicate=False` skips the shuffle that drops repeated deliveries, for callers
    whose aggregate gives the same result on exact copies (a minimum, a maximum).
    """
    levels = list(settings.entity_level_columns) if "entity" in by else []
    cols = [c for c in by if c != "entity"] + levels + list(extra)
    df = included_for_incidence(records) if included else records
    cols = list(dict.fromkeys(cols))
    if settings.records_distinct or not deduplicate:
        df = df.select("record_id", *[c for c in cols if c != "record_id"])
    else:
        df = distinct_records(df, cols)
    if levels:
        df = strata.explode_entities(df, levels)
    return df


def count_records(
    records: DataFrame,
    by: Sequence[str],
    grid: DataFrame | None,
    settings: Settings,
    condition: Column | None = None,
    condition_columns: Sequence[str] = (),
    national_total: bool = True,
    count_col: str = COUNT,
) -> DataFrame:
    """Count included distinct records per stratum `by`, zero-filled over `grid`.

    `condition` restricts which records are counted while keeping the strata it
    empties as zeros. With `national_total` and `region` in `by`, the top region
    counts every record whatever its region; otherwise regions are matched literally.
    """
    df = prepare_records(records, by, settings, extra=condition_columns)
    df = apply_subset(df, condition)
    agg = [F.count(F.lit(1)).alias(count_col)]
    if national_total:
        counted = strata.aggregate_with_national_total(df, by, agg, settings)
    else:
        counted = df.groupBy(*by).agg(*agg)
    if grid is None:
        return counted
    return strata.zero_fill(grid, counted, by, {count_col: 0}).select(*by, count_col)


def incidence_grid(spark, entity_labels: DataFrame, settings: Settings, regions: bool = True) -> DataFrame:
    """yoi x sex x region x agegroup x entity, without sub-region cells before the regional start year."""
    dims = {"yoi": strata.year_range(*settings.incidence_years), "sex": settings.sexes}
    if regions:
        dims["region"] = settings.regions
    dims["agegroup"] = settings.agegroups
    grid = strata.level_grid(spark, dims, base=strata.entity_dimension(entity_labels))
    if regions and settings.has_sub_regions:
        grid = strata.drop_early_regional(grid, "yoi", settings.first_year_region, settings)
    return grid


def incidence_counts(spark, records: DataFrame, entity_labels: DataFrame, settings: Settings,
                     condition: Column | None = None, condition_columns: Sequence[str] = ()) -> DataFrame:
    """The release incidence table: included records by yoi, sex, region, agegroup and entity."""
    by = ["yoi", "sex", "region", "agegroup", "entity"]
    grid = incidence_grid(spark, entity_labels, settings)
    return count_records(records, by, grid, settings, condition, condition_columns)


def total_count(records: DataFrame, settings: Settings) -> DataFrame:
    """Distinct included records in one row (0 when there are none)."""
    df = prepare_records(records, [], settings)
    return df.agg(F.count(F.lit(1)).cast("long").alias(COUNT))
