"""Release comparison jobs.

The two releases compared are the current one, built from all tumour records, and
the previous one rebuilt from the records registered before its cut-off, both with
the same settings. Differences between them are then due to late registrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.functions.skellam import skellam_p_value
from epitables.jobs.common import PREVIOUS_RELEASE_CUTOFF, SETTINGS, load, work_folder
from epitables.operators import compare
from epitables.operators.fdr import with_bh
from epitables.operators.records import as_of
from epitables.plans.release import distinct_release_records, statistic_tables


# Adjusted p-value below which a changed cell is explained record by record.
SIGNIFICANT = 0.05


def _skellam_sql(new: str, old: str) -> str:
    """Two-sided Skellam p-value as a DuckDB expression, by the same 64-point
    saddle-point inversion as the Spark column."""
    n = f"(({new}) + ({old}))::DOUBLE"
    k = f"(abs(({new}) - ({old})) + 1)::DOUBLE"
    s = f"asinh(greatest({k}, 2 * sqrt({n})) / {n})"
    h = f"(least(pi(), 12 / sqrt({n} * cosh({s}))) / 64)"
    r = f"exp(-{s})"
    t = f"((j + 0.5) * {h})"
    a = f"({n} * sinh({s}) * sin({t}) - {k} * {t})"
    term = (
        f"exp({n} * (cosh({s}) * cos({t}) - 1) - {k} * {s}) * (cos({a}) * (1 - {r} * cos({t})) "
        f"+ sin({a}) * {r} * sin({t})) / (1 - 2 * {r} * cos({t}) + {r} * {r})"
    )
    body = f"2 * {h} / pi() * list_sum(list_transform(range(64), lambda j: {term}))"
    return f"CASE WHEN ({new}) + ({old}) > 0 THEN least(1.0, {body}) END"


_INCIDENCE = """
WITH rec_new AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0
), rec_old AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, entity_level_10, entity_level_20, entity_level_30
  FROM tumour_records WHERE excl_imp_total = 0 AND registered_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'
), ent AS (
  SELECT 'n' AS rel, record_id, yoi, sex, region, agegroup, entity_level_10 AS entity FROM rec_new WHERE entity_level_10 IS NOT NULL
  UNION SELECT 'n', record_id, yoi, sex, region, agegroup, entity_level_20 FROM rec_new WHERE entity_level_20 IS NOT NULL
  UNION SELECT 'n', record_id, yoi, sex, region, agegroup, entity_level_30 FROM rec_new WHERE entity_level_30 IS NOT NULL
  UNION SELECT 'o', record_id, yoi, sex, region, agegroup, entity_level_10 FROM rec_old WHERE entity_level_10 IS NOT NULL
  UNION SELECT 'o', record_id, yoi, sex, region, agegroup, entity_level_20 FROM rec_old WHERE entity_level_20 IS NOT NULL
  UNION SELECT 'o', record_id, yoi, sex, region, agegroup, entity_level_30 FROM rec_old WHERE entity_level_30 IS NOT NULL
), both_regions AS (
  SELECT rel, yoi, sex, region, agegroup, entity FROM ent WHERE region BETWEEN 11 AND 15
  UNION ALL SELECT rel, yoi, sex, 10, agegroup, entity FROM ent
), cnt AS (
  SELECT yoi, sex, region, agegroup, entity, count(*) FILTER (WHERE rel = 'n') AS n_new,
         count(*) FILTER (WHERE rel = 'o') AS n_old
  FROM both_regions GROUP BY ALL
), grid AS (
  SELECT y.range::INT AS yoi, s.range::INT AS sex, r.range::INT AS region, a.range::INT AS agegroup, e.entity
  FROM range(1990, 2023) y, range(1, 3) s, range(10, 16) r, range(1, 19) a,
       (SELECT DISTINCT entity FROM entity_labels) e
  WHERE r.range = 10 OR y.range >= 2000
), cells AS (
  SELECT g.*, coalesce(c.n_new, 0)::DOUBLE AS new, coalesce(c.n_old, 0)::DOUBLE AS old
  FROM grid g LEFT JOIN cnt c USING (yoi, sex, region, agegroup, entity)
), tested AS (
  SELECT *, """ + _skellam_sql("new", "old") + """ AS p_value FROM cells
), ranked AS (
  SELECT *, count(p_value) OVER (ORDER BY p_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rk,
         count(p_value) OVER () AS n_p
  FROM tested
), adjusted AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * n_p / rk) OVER (
           ORDER BY p_value DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS p_value_bh
  FROM ranked
)
"""

COMPARE_COUNTS_SQL = _INCIDENCE + """
SELECT yoi, sex, region, agegroup, entity, new, old, 'count_new_minus_old' AS stat_type, new - old AS stat_value,
       p_value, 'cancer_record_count' AS column_name, p_value_bh
FROM adjusted
"""

BH_ADJUST_SQL = _INCIDENCE + """
SELECT yoi, sex, region, agegroup, entity, p_value, p_value_bh FROM adjusted
"""

SKELLAM_P_VALUES_SQL = _INCIDENCE + """
SELECT DISTINCT new::BIGINT AS new, old::BIGINT AS old, p_value FROM tested
"""



# Release comparisons in SQL, a second formulation of the comparison jobs: each
# release table is its own SQL over `tumour_records`; the previous release is the
# same SQL over the records registered before the cut-off. Tables are paired with a
# NULL-safe join on their strata, each measure becomes a row, counts and implied
# counts get the Skellam test, and p-values are adjusted over all rows at once.
_PREVIOUS_RECORDS = (
    "(SELECT * FROM tumour_records WHERE registered_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') AS tumour_records"
)

_ALL_KEYS_SQL = [
    ("yoi", "INT"), ("sex", "INT"), ("region", "INT"), ("agegroup", "INT"), ("entity", "INT"), ("period_5", "INT"),
    ("observation_year", "INT"), ("full_years_since_entry", "VARCHAR"),
]


def _previous_release_sql(sql: str) -> str:
    return sql.replace("FROM tumour_records", "FROM " + _PREVIOUS_RECORDS)


def _table_sql() -> dict[str, str]:
    from epitables.jobs.counts import INCIDENCE_COUNTS_SQL
    from epitables.jobs.prevalence import PREVALENCE_BY_AGE_SQL
    from epitables.jobs.quality import QUALITY_EXCLUSION_SQL, QUALITY_GENERAL_SQL, QUALITY_SURVIVAL_SQL

    return {
        "incidence_counts": INCIDENCE_COUNTS_SQL,
        "prevalence_by_age": PREVALENCE_BY_AGE_SQL,
        "quality_general": QUALITY_GENERAL_SQL,
        "quality_exclusion": QUALITY_EXCLUSION_SQL,
        "quality_survival": QUALITY_SURVIVAL_SQL,
    }


def _cells_sql(table: str, keys_out: list[str] | None = None) -> tuple[str, str]:
    """CTE definitions pairing the two releases of `table`, and the name of the CTE
    holding one row per shared cell and measure (without the adjustment)."""
    spec = compare.TABLE_SPECS[table]
    base = _table_sql()[table]
    keys = list(spec.keys)
    on = " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in keys)
    cols = list(dict.fromkeys([m.column for m in spec.measures] + [m.denominator for m in spec.measures if m.denominator]))
    pair = ", ".join([*(f"n.{k}" for k in keys), *(f"n.{c} AS n_{c}" for c in cols), *(f"o.{c} AS o_{c}" for c in cols)])
    if keys_out is None:
        key_select = ", ".join(keys)
    else:
        key_select = ", ".join(
            [f"'{table}' AS table_name"]
            + [(k if k in keys else f"NULL::{t} AS {k}") for k, t in _ALL_KEYS_SQL]
        )
    parts = []
    for m in spec.measures:
        new, old = f"n_{m.column}::DOUBLE", f"o_{m.column}::DOUBLE"
        if m.stat_type == compare.COUNT_DIFF:
            p = _skellam_sql(new, old)
        elif m.stat_type == compare.RATIO_DIFF:
            p = _skellam_sql(f"round_even({new} * n_{m.denominator}, 0)", f"round_even({old} * o_{m.denominator}, 0)")
        else:
            p = "NULL::DOUBLE"
        parts.append(
            f"SELECT {key_select}, {new} AS new, {old} AS old, '{m.stat_type}' AS stat_type, "
            f"{new} - {old} AS stat_value, {p} AS p_value, '{m.column}' AS column_name FROM {table}_pair"
        )
    ctes = (
        f"{table}_new AS ({base}), {table}_old AS ({_previous_release_sql(base)}), "
        f"{table}_pair AS (SELECT {pair} FROM {table}_new n JOIN {table}_old o ON {on}), "
        f"{table}_cells AS ({' UNION ALL '.join(parts)})"
    )
    return ctes, f"{table}_cells"


_ADJUST = """
ranked AS (
  SELECT *, count(p_value) OVER (ORDER BY p_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rk,
         count(p_value) OVER () AS n_p
  FROM cells
), adjusted AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * n_p / rk) OVER (
           ORDER BY p_value DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS p_value_bh
  FROM ranked
)"""

_COMPARISON_OUT = "new, old, stat_type, stat_value, p_value, column_name, p_value_bh"


def adjusted_comparison_sql(new: str, old: str, keys: list[str], column: str) -> str:
    """The last CTEs and the query that compare a count of the tables `new` and `old`."""
    return f"""
cells AS (
  SELECT {", ".join(keys)}, n.{column}::DOUBLE AS new, o.{column}::DOUBLE AS old, '{compare.COUNT_DIFF}' AS stat_type,
         (n.{column} - o.{column})::DOUBLE AS stat_value, {_skellam_sql(f"n.{column}", f"o.{column}")} AS p_value,
         '{column}' AS column_name
  FROM {new} n JOIN {old} o USING ({", ".join(keys)})
), {_ADJUST}
SELECT {", ".join(keys)}, {_COMPARISON_OUT} FROM adjusted
"""


def _compare_one_sql(table: str) -> str:
    ctes, cells = _cells_sql(table)
    keys = ", ".join(compare.TABLE_SPECS[table].keys)
    return (
        f"WITH {ctes}, cells AS (SELECT * FROM {cells}), {_ADJUST}\n"
        f"SELECT {keys}, {_COMPARISON_OUT} FROM adjusted"
    )


def _pooled_sql() -> str:
    """CTEs ending in `adjusted`: every comparable table stacked, one pooled adjustment."""
    defs, names = [], []
    for table in compare.TABLE_SPECS:
        ctes, cells = _cells_sql(table, keys_out=[k for k, _ in _ALL_KEYS_SQL])
        defs.append(ctes)
        names.append(cells)
    union = " UNION ALL ".join(f"SELECT * FROM {n}" for n in names)
    return f"WITH {', '.join(defs)}, cells AS ({union}), {_ADJUST}"


COMPARE_PREVALENCE_COUNTS_SQL = _compare_one_sql("prevalence_by_age")
COMPARE_QUALITY_GENERAL_SQL = _compare_one_sql("quality_general")
COMPARE_QUALITY_EXCLUSION_SQL = _compare_one_sql("quality_exclusion")
COMPARE_QUALITY_SURVIVAL_SQL = _compare_one_sql("quality_survival")

COMPARE_RELEASE_TABLES_SQL = _pooled_sql() + f"""
SELECT table_name, {", ".join(k for k, _ in _ALL_KEYS_SQL)}, {_COMPARISON_OUT} FROM adjusted
"""

_SUMMARY_SELECT = """
SELECT table_name, stat_type, column_name, count(*)::BIGINT AS n_tests,
       count(*) FILTER (WHERE p_value_bh < 0.01)::BIGINT AS n_p_value_bh_lte_001,
       count(*) FILTER (WHERE p_value_bh < 0.05)::BIGINT AS n_p_value_bh_lte_005,
       count(*) FILTER (WHERE p_value < 0.01)::BIGINT AS n_p_value_lte_001,
       count(*) FILTER (WHERE p_value < 0.05)::BIGINT AS n_p_value_lte_005,
       min(stat_value)::DOUBLE AS min_stat_value, median(stat_value)::DOUBLE AS median_stat_value,
       max(stat_value)::DOUBLE AS max_stat_value,
       count(*) FILTER (WHERE p_value IS NULL)::BIGINT AS n_na_p_value,
       count(*) FILTER (WHERE new IS NULL)::BIGINT AS n_na_x,
       count(*) FILTER (WHERE old IS NULL)::BIGINT AS n_na_y,
       count(*) FILTER (WHERE new IS NULL AND old IS NULL)::BIGINT AS n_na_x_and_na_y{extra}
FROM adjusted GROUP BY table_name, stat_type, column_name
"""

COMPARE_SUMMARY_SQL = _pooled_sql() + _SUMMARY_SELECT.format(extra="")

# The stored-release comparison reads the same two releases back from their bundles.
COMPARE_STORED_RELEASES_SQL = _pooled_sql() + _SUMMARY_SELECT.format(extra=",\n       '9.1' AS old_version")

DIFFERENCE_SERIES_SQL = (
    "WITH "
    + _cells_sql("incidence_counts")[0]
    + ", "
    + _cells_sql("prevalence_by_age")[0]
    + """,
series AS (
  SELECT 'incidence_counts' AS table_name, yoi AS year, entity, sum(new) AS sum_new, sum(old) AS sum_old
  FROM incidence_counts_cells WHERE region = 10 GROUP BY ALL
  UNION ALL
  SELECT 'deaths_by_year', year, entity, sum(cancer_death_count), sum(cancer_death_count)
  FROM death_counts WHERE region = 10 AND year BETWEEN 1990 AND 2022 GROUP BY ALL
  UNION ALL
  SELECT 'prevalence_by_age', observation_year, entity, sum(new), sum(old)
  FROM prevalence_by_age_cells WHERE region = 10 AND full_years_since_entry = '0 - 999' GROUP BY ALL
), labels AS (SELECT DISTINCT entity, label FROM entity_labels)
SELECT s.table_name, s.year::INT AS year, s.entity::INT AS entity,
       CASE WHEN l.label IS NOT NULL THEN s.entity::VARCHAR || ': ' || l.label ELSE s.entity::VARCHAR END
         AS entity_label,
       s.sum_new::BIGINT AS sum_new, s.sum_old::BIGINT AS sum_old, (s.sum_new - s.sum_old)::BIGINT AS difference
FROM series s LEFT JOIN labels l USING (entity)
"""
)

def _releases(spark: SparkSession, data_dir: str, shared_copy: bool = True):
    """The current and the previous release (lazy tables).

    With `shared_copy`, for jobs that use several tables of both releases, both are
    built from one written copy of the distinct records, so the records are
    de-duplicated once rather than once per table and release. A job that compares
    one table de-duplicates only that table's columns, twice, which costs less than
    writing a copy of every release column.
    """
    records, settings = load(spark, data_dir, "tumour_records"), SETTINGS
    if shared_copy:
        records, settings = distinct_release_records(records, work_folder(spark, "records"), SETTINGS)
    deaths = load(spark, data_dir, "death_counts")
    labels = load(spark, data_dir, "entity_labels")
    new = statistic_tables(spark, records, deaths, labels, settings)
    old = statistic_tables(spark, as_of(records, PREVIOUS_RELEASE_CUTOFF), deaths, labels, settings)
    return new, old, labels


def _compare_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    new, old, _ = _releases(spark, data_dir, shared_copy=False)
    spec = compare.TABLE_SPECS[table]
    return compare.compare_table(new[table], old[table], spec)


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence of the current against the previous release, per cell, with the
    Skellam test and the false-discovery-rate adjustment."""
    return _compare_one(spark, data_dir, "incidence_counts")


# Records that a flagged cell counts now but not in the previous release.  That release holds
# a part of today's records, so none were removed.
RECORDS_BEHIND_FLAGGED_CELLS_SQL = _INCIDENCE + """
, late AS (
  SELECT DISTINCT record_id, yoi, sex, region, agegroup, diagnosis_date, registered_at,
         unnest([entity_level_10, entity_level_20, entity_level_30]) AS entity
  FROM tumour_records WHERE excl_imp_total = 0 AND registered_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
)
SELECT DISTINCT a.yoi, a.sex, a.region, a.agegroup, a.entity, record_id, 'added' AS change, diagnosis_date,
       registered_at::TIMESTAMP AS registered_at
FROM adjusted a JOIN late l ON l.yoi = a.yoi AND l.sex = a.sex AND l.agegroup = a.agegroup AND l.entity = a.entity
                            AND (a.region = 10 OR a.region = l.region)
WHERE p_value_bh < 0.05
"""


def records_behind_flagged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that explain every significantly changed cell of the incidence comparison."""
    records = load(spark, data_dir, "tumour_records")
    return compare.records_behind_cells(
        compare_counts(spark, data_dir).where(F.col("p_value_bh") < SIGNIFICANT),
        records, as_of(records, PREVIOUS_RELEASE_CUTOFF), SETTINGS,
    )


def compare_prevalence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalent patient counts of the two releases per stratum, tested like incidence."""
    return _compare_one(spark, data_dir, "prevalence_by_age")


def compare_quality_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """General quality table of the two releases: percentage-point differences and a
    tested difference of mortality-to-incidence ratios."""
    return _compare_one(spark, data_dir, "quality_general")


def compare_quality_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusion table of the two releases as percentage-point differences."""
    return _compare_one(spark, data_dir, "quality_exclusion")


def compare_quality_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival-quality table of the two releases as percentage-point differences."""
    return _compare_one(spark, data_dir, "quality_survival")


def compare_release_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comparable tables of the two releases with one pooled adjustment."""
    new, old, _ = _releases(spark, data_dir)
    return compare.compare_releases(new, old)


def skellam_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test p-value for every distinct pair of counts met in the incidence comparison."""
    new, old, _ = _releases(spark, data_dir, shared_copy=False)
    cells = compare.align(
        new["incidence_counts"], old["incidence_counts"], compare.TABLE_SPECS["incidence_counts"].keys,
        ["cancer_record_count"],
    )
    pairs = cells.select(
        F.col("n__cancer_record_count").cast("long").alias("new"),
        F.col("o__cancer_record_count").cast("long").alias("old"),
    ).dropDuplicates()
    return pairs.withColumn("p_value", skellam_p_value(F.col("new"), F.col("old")))


def bh_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted p-values of the incidence comparison, computed over all cells at once."""
    new, old, _ = _releases(spark, data_dir, shared_copy=False)
    spec = compare.TABLE_SPECS["incidence_counts"]
    rows, keys = compare.compare_cells(new["incidence_counts"], old["incidence_counts"], spec), list(spec.keys)
    return with_bh(rows.select(*keys, "p_value")).select(*keys, "p_value", "p_value_bh")


def compare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, statistic type and column: tests run, significant results and the
    spread of differences of the pooled release comparison."""
    return compare.comparison_summary(compare_release_tables(spark, data_dir))


def _series(spark: SparkSession, data_dir: str, incidence: DataFrame, prevalence: DataFrame) -> DataFrame:
    """The difference series from the compared cells of incidence and prevalence."""
    deaths = load(spark, data_dir, "death_counts").where(
        F.col("year").between(SETTINGS.first_year_incidence, SETTINGS.last_year_incidence)
    )
    death_rows = deaths.select(
        "year", "region", "entity", F.col("cancer_death_count").alias("new"), F.col("cancer_death_count").alias("old")
    )
    return compare.difference_series(
        {
            "incidence_counts": incidence.withColumnRenamed("yoi", "year"),
            "deaths_by_year": death_rows,
            "prevalence_by_age": prevalence.where(F.col("full_years_since_entry") == "0 - 999").withColumnRenamed("observation_year", "year"),
        },
        load(spark, data_dir, "entity_labels"),
        SETTINGS.top_region,
    )


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly national new-minus-old sums per entity of incidence, deaths and
    prevalence, labelled for plotting."""
    new, old, _ = _releases(spark, data_dir)
    cells = [compare.compare_cells(new[t], old[t], compare.TABLE_SPECS[t]) for t in ("incidence_counts", "prevalence_by_age")]
    return _series(spark, data_dir, *cells)


def summary_and_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """`compare_summary` and `difference_series` from one comparison of the two releases."""
    rows = compare_release_tables(spark, data_dir)
    cells = [rows.where(F.col("table_name") == t).drop("table_name") for t in ("incidence_counts", "prevalence_by_age")]
    keys = [("yoi", "region", "entity"), ("observation_year", "region", "entity", "full_years_since_entry")]
    return compare.comparison_summary(rows), _series(spark, data_dir, *[c.select(*k, "new", "old") for c, k in zip(cells, keys)])
