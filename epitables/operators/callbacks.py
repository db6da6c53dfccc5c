"""Caller-supplied statistics per entity and per entity level.

`per_entity` runs a statistic separately on the records of each entity. The
statistic is given as aggregate Columns, so it is computed with partial
aggregation and one shuffle: the all-sites entity holds nearly every record and a
per-group Python function would have to hold it in one task. `per_level` runs a
caller's grouped statistic once per entity-level column, with that column added to
the grouping, and stacks the results under `entity`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.operators import strata


def per_entity(
    records: DataFrame,
    level_columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per entity (and `by` strata) having records, with the caller's aggregates."""
    df = strata.explode_entities(records, level_columns)
    return df.groupBy(*by, strata.ENTITY).agg(*aggregates)


def per_level(
    records: DataFrame,
    level_columns: Sequence[str],
    statistic: Callable[[DataFrame, list[str]], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `statistic(df, by + [level])` for each level column and stack the results.

    The level column of each result is renamed `entity`, and `entity_level` names the
    level it came from; records with no value at a level are left out of that level.
    """
    parts = []
    for level in level_columns:
        df = records.where(F.col(level).isNotNull())
        res = statistic(df, [*by, level]).withColumnRenamed(level, strata.ENTITY)
        parts.append(res.withColumn("entity_level", F.lit(level)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
