"""Release comparison: align two releases cell by cell, compute differences and
tests per measure, pool the p-values into one false-discovery-rate adjustment,
and summarise.

Each table kind has a list of measures. A count is compared by its difference and
a Skellam test; a ratio by its difference, tested on the counts it implies; a
percentage or a survival value by its difference alone. The aligned table is turned
into one row per cell and measure with `inline` over an array of structs, so all
measures of a table come from one join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.columns import count_if
from epitables.functions.skellam import skellam_p_value
from epitables.operators import strata
from epitables.operators.fdr import with_bh
from epitables.operators.records import included_for_incidence

COUNT_DIFF = "count_new_minus_old"
PROPORTION_DIFF = "proportion_new_minus_old"
RATIO_DIFF = "ratio_new_minus_old"
SURVIVAL_DIFF = "survival_new_minus_old"
# Statistic types that have a significance test.
TESTED = (COUNT_DIFF, RATIO_DIFF)

COMPARISON_COLUMNS = ["new", "old", "stat_type", "stat_value", "p_value", "column_name", "p_value_bh"]


@dataclass(frozen=True)
class Measure:
    """One compared column: its statistic type and, for ratios, the denominator column."""

    column: str
    stat_type: str
    denominator: str | None = None


@dataclass(frozen=True)
class TableSpec:
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]


def _pct(*cols: str) -> tuple[Measure, ...]:
    return tuple(Measure(c, PROPORTION_DIFF) for c in cols)


TABLE_SPECS: dict[str, TableSpec] = {
    "incidence_counts": TableSpec(
        ("yoi", "sex", "region", "agegroup", "entity"), (Measure("cancer_record_count", COUNT_DIFF),)
    ),
    "prevalence_by_age": TableSpec(
        ("sex", "region", "agegroup", "entity", "observation_year", "full_years_since_entry"),
        (Measure("prevalent_patient_count", COUNT_DIFF),),
    ),
    "quality_general": TableSpec(
        ("sex", "period_5", "entity", "region"),
        _pct("pct_mv", "pct_dco") + (Measure("ratio_mi", RATIO_DIFF, "no_cases_included"),),
    ),
    "quality_exclusion": TableSpec(
        ("sex", "period_5", "entity", "region"),
        _pct("pct_cases_included", "pct_missing_icd10", "pct_missing_entity", "pct_benign_insitu",
             "pct_multiple_primary"),
    ),
    "quality_survival": TableSpec(
        ("sex", "period_5", "entity"),
        _pct("percentage_included", "percentage_excl_surv_age", "percentage_excl_surv_dco",
             "percentage_excl_surv_autopsy", "percentage_excl_surv_negativefou", "percentage_excl_surv_multiple",
             "percentage_not_reported"),
    ),
}

ALL_KEYS = [
    "yoi", "sex", "region", "agegroup", "entity", "period_5", "observation_year", "full_years_since_entry",
]


def align(new: DataFrame, old: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Inner-join two releases on their strata (NULL matches NULL); strata found in
    one release only are dropped."""
    n = new.select(*keys, *[F.col(c).alias(f"n__{c}") for c in columns])
    o = old.select(*[F.col(k).alias(f"o__{k}") for k in keys], *[F.col(c).alias(f"o__{c}") for c in columns])
    cond = [F.col(k).eqNullSafe(F.col(f"o__{k}")) for k in keys]
    joined = n.join(o, cond, "inner")
    return joined.drop(*[f"o__{k}" for k in keys])


def _measure_struct(m: Measure) -> Column:
    new = F.col(f"n__{m.column}").cast("double")
    old = F.col(f"o__{m.column}").cast("double")
    if m.stat_type == COUNT_DIFF:
        p = skellam_p_value(new, old)
    elif m.stat_type == RATIO_DIFF:
        implied_new = F.bround(new * F.col(f"n__{m.denominator}").cast("double"), 0)
        implied_old = F.bround(old * F.col(f"o__{m.denominator}").cast("double"), 0)
        p = skellam_p_value(implied_new, implied_old)
    else:
        p = F.lit(None).cast("double")
    return F.struct(
        new.alias("new"),
        old.alias("old"),
        F.lit(m.stat_type).alias("stat_type"),
        (new - old).alias("stat_value"),
        p.alias("p_value"),
        F.lit(m.column).alias("column_name"),
    )


def compare_cells(new: DataFrame, old: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per shared cell and measure: new, old, stat_type, stat_value, p_value,
    column_name (without the adjustment)."""
    columns = [m.column for m in spec.measures] + [m.denominator for m in spec.measures if m.denominator]
    aligned = align(new, old, spec.keys, list(dict.fromkeys(columns)))
    rows = F.inline(F.array(*[_measure_struct(m) for m in spec.measures]))
    return aligned.select(*spec.keys, rows)


def compare_table(new: DataFrame, old: DataFrame, spec: TableSpec) -> DataFrame:
    """Cell comparison of one table with its own false-discovery-rate adjustment."""
    cells = compare_cells(new, old, spec)
    if any(m.stat_type in TESTED for m in spec.measures):
        adjusted = with_bh(cells)
    else:
        adjusted = cells.withColumn("p_value_bh", F.lit(None).cast("double"))
    return adjusted.select(*spec.keys, *COMPARISON_COLUMNS)


def compare_releases(
    new: Mapping[str, DataFrame], old: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = TABLE_SPECS
) -> DataFrame:
    """Compare every table present in both releases and known to `specs`, stacked
    with `table_name`; strata a table lacks are NULL and the p-values of all tables
    are adjusted together."""
    parts = []
    for name in specs:
        if name in new and name in old:
            cells = compare_cells(new[name], old[name], specs[name]).withColumn("table_name", F.lit(name))
            parts.append(cells)
    if not parts:
        raise ValueError("the releases share no comparable table")
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    for k in ALL_KEYS:
        if k not in stacked.columns:
            stacked = stacked.withColumn(k, F.lit(None))
    typed = [F.col(k).cast("string" if k == "full_years_since_entry" else "int").alias(k) for k in ALL_KEYS]
    stacked = stacked.select("table_name", *typed, *COMPARISON_COLUMNS[:-1])
    return with_bh(stacked).select("table_name", *ALL_KEYS, *COMPARISON_COLUMNS)


def records_behind_cells(cells: DataFrame, new: DataFrame, old: DataFrame, settings: Settings) -> DataFrame:
    """The records that make incidence `cells` differ between two releases.

    One row per cell and included record that counts in it in one release only: the cell,
    `record_id`, `change` ('added' or 'removed'), `diagnosis_date` and `registered_at`.  The
    cells are looked up before anything is grouped, so only their own records are moved.
    """
    keys = list(TABLE_SPECS["incidence_counts"].keys)
    wanted = cells.select(*keys).dropDuplicates()
    dates = ["diagnosis_date", "registered_at"]
    national = F.lit(settings.top_region)
    own = F.when(F.col("region").isin(list(settings.sub_regions)), F.col("region"))

    def placed(records: DataFrame, in_new: bool) -> DataFrame:
        df = included_for_incidence(records).select("record_id", *[k for k in keys if k != "entity"], *dates, *settings.entity_level_columns)
        df = df.withColumn("region", F.explode(F.array_compact(F.array(national, own))))
        df = strata.explode_entities(df, settings.entity_level_columns).join(wanted, keys)
        return df.select(*keys, "record_id", *dates, F.lit(in_new).alias("new"))

    both = placed(new, True).union(placed(old, False))
    found = both.groupBy(*keys, "record_id").agg(
        F.min("new").alias("always_new"), F.max("new").alias("ever_new"), *[F.max(d).alias(d) for d in dates]
    )
    found = found.where(F.col("always_new") == F.col("ever_new"))
    return found.select(*keys, "record_id", F.when(F.col("ever_new"), "added").otherwise("removed").alias("change"), *dates)


def comparison_summary(comparisons: DataFrame) -> DataFrame:
    """Tests run, significant results and the spread of differences per table,
    statistic type and column. "lte" columns count p strictly below the threshold."""
    p, q, v = F.col("p_value"), F.col("p_value_bh"), F.col("stat_value")
    return comparisons.groupBy("table_name", "stat_type", "column_name").agg(
        F.count(F.lit(1)).alias("n_tests"),
        count_if(q < 0.01).alias("n_p_value_bh_lte_001"),
        count_if(q < 0.05).alias("n_p_value_bh_lte_005"),
        count_if(p < 0.01).alias("n_p_value_lte_001"),
        count_if(p < 0.05).alias("n_p_value_lte_005"),
        F.min(v).cast("double").alias("min_stat_value"),
        F.median(v).cast("double").alias("median_stat_value"),
        F.max(v).cast("double").alias("max_stat_value"),
        count_if(p.isNull()).alias("n_na_p_value"),
        count_if(F.col("new").isNull()).alias("n_na_x"),
        count_if(F.col("old").isNull()).alias("n_na_y"),
        count_if(F.col("new").isNull() & F.col("old").isNull()).alias("n_na_x_and_na_y"),
    )


def difference_series(
    comparisons: Mapping[str, DataFrame], entity_labels: DataFrame, top_region: int = 10
) -> DataFrame:
    """Yearly national sums of new and old values per entity, for plotting.

    `comparisons` maps a table name to its comparison rows with a `year` column (the
    caller renames yoi or observation_year and applies any window filter). Rows
    are summed over sexes and age groups.
    """
    parts = []
    for name, rows in comparisons.items():
        part = rows.where(F.col("region") == F.lit(top_region)).groupBy("year", "entity").agg(
            F.sum("new").cast("long").alias("sum_new"), F.sum("old").cast("long").alias("sum_old")
        )
        parts.append(part.withColumn("table_name", F.lit(name)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    labels = entity_labels.select("entity", "label").dropDuplicates(["entity"])
    out = stacked.join(labels, "entity", "left")
    return out.select(
        "table_name",
        F.col("year").cast("int"),
        F.col("entity").cast("int"),
        F.when(F.col("label").isNotNull(), F.concat_ws(": ", F.col("entity").cast("string"), F.col("label")))
        .otherwise(F.col("entity").cast("string"))
        .alias("entity_label"),
        "sum_new",
        "sum_old",
        (F.col("sum_new") - F.col("sum_old")).alias("difference"),
    )
