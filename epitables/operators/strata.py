"""Strata: entity membership, level grids, national totals and zero filling.

Every release table is an aggregate over a *level space*, the product of a few
small dimensions (years, sexes, regions, age groups, entities). The operators here
turn record-level aggregates into such tables:

* a record belongs to every non-NULL value of its entity-level columns, so one
  `explode` gives each record one row per entity it counts in;
* the top region is the whole country, not the sum of sub-regions: records coded
  directly to the top region or with no region still count nationally. One
  aggregation with grouping sets computes the regional and the national cells;
* the grid is generated from the dimensions with `explode` (no cross join) and the
  aggregate is left-joined onto it, so every allowed cell has a row and values
  outside the level space get none.

Aggregation always happens before the grid join. The grid is bounded by the
product of the dimension sizes, independent of the number of records, and the
aggregate is never larger than the grid plus out-of-space groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.config import Settings

ENTITY = "entity"


def entity_array(level_columns: Sequence[str]) -> Column:
    """Distinct non-NULL entity codes of a record across its level columns."""
    return F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in level_columns])))


def explode_entities(df: DataFrame, level_columns: Sequence[str], entity_col: str = ENTITY) -> DataFrame:
    """One row per record and entity it belongs to; records with no entity vanish."""
    return df.withColumn(entity_col, F.explode(entity_array(level_columns)))


def entity_dimension(entity_labels: DataFrame, entities: Sequence[int] | None = None) -> DataFrame:
    """The entity level space: every labelled entity, optionally restricted to a caller list."""
    dim = entity_labels.select(F.col("entity").cast("int").alias(ENTITY)).where(F.col(ENTITY).isNotNull())
    if entities is not None:
        dim = dim.where(F.col(ENTITY).isin(list(entities)))
    return dim.dropDuplicates([ENTITY])


def level_grid(
    spark: SparkSession,
    dims: Mapping[str, Sequence],
    base: DataFrame | None = None,
) -> DataFrame:
    """Generate every combination of the given dimensions.

    `base` (for example the entity dimension) is the seed; each further dimension
    is added by exploding a literal array, which Spark runs as a Generate in one
    stage. The result size is the product of the dimension sizes.
    """
    df = base if base is not None else spark.range(1).select(F.lit(0).alias("_seed"))
    for name, values in dims.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    if base is None:
        df = df.drop("_seed")
    return df


def year_range(lo: int, hi: int) -> list[int]:
    return list(range(lo, hi + 1))


def drop_early_regional(df: DataFrame, year_col: str, first_year: int, settings: Settings) -> DataFrame:
    """Remove sub-region rows of years before the regional start year.

    National rows of those years stay: early records still count in the country
    total, only the regional split is not published.
    """
    return df.where((F.col("region") == F.lit(settings.top_region)) | (F.col(year_col) >= F.lit(first_year)))


def aggregate_with_national_total(
    df: DataFrame,
    by: Sequence[str],
    aggs: Sequence[Column],
    settings: Settings,
    region_col: str = "region",
) -> DataFrame:
    """Aggregate by `by`, replacing the top region's cells with whole-country totals.

    With sub-regions, one aggregation over two grouping sets (with and without
    region) yields both: the set without region becomes the top region, and of the
    set with region only the sub-regions are kept. Partial aggregation runs before
    the shuffle, so a region holding a third of all rows costs no more than others.
    Without sub-regions every record is national and region is the top region.
    """
    by = list(by)
    if region_col not in by:
        return df.groupBy(*by).agg(*aggs)
    rest = [c for c in by if c != region_col]
    top = F.lit(settings.top_region).cast("int")
    if not settings.has_sub_regions:
        out = df.groupBy(*rest).agg(*aggs).withColumn(region_col, top)
        return out.select(*by, *[c for c in out.columns if c not in by])
    g = "_national"
    out = df.groupingSets([by, rest], *by).agg(*aggs, F.grouping(region_col).alias(g))
    out = out.where((F.col(g) == 1) | F.col(region_col).isin(list(settings.sub_regions)))
    out = out.withColumn(region_col, F.when(F.col(g) == 1, top).otherwise(F.col(region_col))).drop(g)
    return out


def zero_fill(grid: DataFrame, agg: DataFrame, keys: Sequence[str], fill: Mapping[str, object]) -> DataFrame:
    """Left-join an aggregate onto its grid; cells without a group get the `fill` values."""
    out = grid.join(agg, list(keys), "left")
    for name, value in fill.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out
