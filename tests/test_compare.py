from datetime import datetime
from decimal import Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.functions.skellam import skellam_p_value
from epitables.jobs import compare as jobs
from epitables.operators import compare
from epitables.operators.fdr import with_bh
from epitables.operators.prevalence import follow_up_per_subject
from epitables.plans import comparison
from epitables.sources.tables import SCHEMAS
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

INC_KEYS = ["yoi", "sex", "region", "agegroup", "entity"]

GOLDEN = [
    (1, 0, 0.1184195617), (1, 1, 0.6914916774), (5, 3, 0.3684909145), (10, 10, 0.9102196881),
    (20, 10, 0.05513623362), (0, 12, 0.0004400546988), (100, 60, 0.001390320655),
    (1000, 900, 0.02113514185), (200, 0, 8.803078411e-43), (100000, 99000, 0.02490974325),
]


def exact_two_sided(x: int, y: int) -> float:
    """2 * P(D > |x - y|) for D the difference of two Poisson((x+y)/2) counts, by direct
    convolution in 60-digit decimals."""
    getcontext().prec = 60
    m = Decimal(x + y) / 2
    d = abs(x - y)
    top = int(6 * (x + y) + 60)
    pmf = [Decimal(0)] * (top + 1)
    pmf[0] = (-m).exp()
    for i in range(1, top + 1):
        pmf[i] = pmf[i - 1] * m / i
    tail = Decimal(0)
    for a in range(top + 1):
        for b in range(0, max(0, a - d)):
            tail += pmf[a] * pmf[b]
    return float(2 * tail)


def test_skellam_golden_values(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in GOLDEN] + [(0, 0)], "new long, old long")
    got = {(r["new"], r["old"]): r["p"] for r in df.select("*", skellam_p_value(F.col("new"), F.col("old")).alias("p")).collect()}
    for a, b, want in GOLDEN:
        assert got[(a, b)] == pytest.approx(want, rel=1e-6)
    assert got[(0, 0)] is None


def test_skellam_against_convolution(spark):
    pairs = [(0, 1), (2, 2), (3, 7), (15, 4), (30, 30), (41, 60)]
    df = spark.createDataFrame(pairs, "new long, old long")
    rows = df.select("*", skellam_p_value(F.col("new"), F.col("old")).alias("p")).collect()
    for r in rows:
        assert r["p"] == pytest.approx(exact_two_sided(r["new"], r["old"]), rel=1e-7)


def test_skellam_symmetric(spark):
    df = spark.createDataFrame([(3, 9), (9, 3), (0, 5), (5, 0)], "new long, old long")
    got = {(r["new"], r["old"]): r["p"] for r in df.select("*", skellam_p_value(F.col("new"), F.col("old")).alias("p")).collect()}
    assert got[(3, 9)] == got[(9, 3)] and got[(0, 5)] == got[(5, 0)]


def test_bh_example(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.01, 0.04, 0.03, 0.03, None, 0.5])], "i int, p_value double")
    got = {r["i"]: r["p_value_bh"] for r in with_bh(df).collect()}
    want = [0.05, 0.05, 0.05, 0.05, None, 0.5]
    for i, w in enumerate(want):
        assert (got[i] is None) if w is None else got[i] == pytest.approx(w, rel=1e-12)


def test_bh_matches_sort_on_many_values(spark):
    import random

    rnd = random.Random(7)
    ps = [rnd.choice([None, 0.0, 1.0, rnd.random(), rnd.random() ** 8, 1e-30 * rnd.random()]) for _ in range(3000)]
    ps += [0.25] * 50
    df = spark.createDataFrame(list(enumerate(ps)), "i int, p_value double")
    got = {r["i"]: r["p_value_bh"] for r in with_bh(df).collect()}
    vals = sorted(p for p in ps if p is not None)
    n = len(vals)
    rank_hi = {}
    for idx, p in enumerate(vals, start=1):
        rank_hi[p] = idx
    adj = {}
    running = 1.0
    for p in sorted(rank_hi, reverse=True):
        running = min(running, p * n / rank_hi[p])
        adj[p] = min(1.0, running)
    for i, p in enumerate(ps):
        if p is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(adj[p], rel=1e-12, abs=1e-300)


@pytest.mark.parametrize(
    "name,sql,keys",
    [
        ("compare_counts", jobs.COMPARE_COUNTS_SQL, INC_KEYS),
        ("bh_adjust", jobs.BH_ADJUST_SQL, INC_KEYS),
        ("skellam_p_values", jobs.SKELLAM_P_VALUES_SQL, ["new", "old"]),
    ],
)
def test_job_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys, rel=1e-6, abs_tol=1e-15)


def test_swapping_releases_negates(spark):
    new = spark.createDataFrame([(1, 5), (2, 0), (3, 7)], "k int, cancer_record_count long")
    old = spark.createDataFrame([(1, 3), (2, 0), (4, 1)], "k int, cancer_record_count long")
    spec = compare.TableSpec(("k",), (compare.Measure("cancer_record_count", compare.COUNT_DIFF),))
    a = {r["k"]: r for r in compare.compare_table(new, old, spec).collect()}
    b = {r["k"]: r for r in compare.compare_table(old, new, spec).collect()}
    assert set(a) == {1, 2}
    assert a[1]["stat_value"] == -b[1]["stat_value"] and a[1]["p_value"] == b[1]["p_value"]
    assert a[2]["p_value"] is None and a[2]["p_value_bh"] is None


def test_release_comparison_shapes(spark, sf001):
    rows = jobs.compare_release_tables(spark, sf001)
    summary = compare.comparison_summary(rows).toPandas()
    assert set(summary["table_name"]) == set(compare.TABLE_SPECS)
    assert (summary.loc[summary.stat_type == "proportion_new_minus_old", "n_na_p_value"]
            == summary.loc[summary.stat_type == "proportion_new_minus_old", "n_tests"]).all()
    pdf = rows.toPandas()
    tested = pdf.dropna(subset=["p_value"])
    assert (tested["p_value_bh"] >= tested["p_value"] - 1e-15).all()


SQL_CASES = [
    ("compare_prevalence_counts", jobs.COMPARE_PREVALENCE_COUNTS_SQL,
     ["sex", "region", "agegroup", "entity", "observation_year", "full_years_since_entry"]),
    ("compare_quality_general", jobs.COMPARE_QUALITY_GENERAL_SQL, ["sex", "period_5", "entity", "region", "column_name"]),
    ("compare_quality_exclusion", jobs.COMPARE_QUALITY_EXCLUSION_SQL,
     ["sex", "period_5", "entity", "region", "column_name"]),
    ("compare_quality_survival", jobs.COMPARE_QUALITY_SURVIVAL_SQL, ["sex", "period_5", "entity", "column_name"]),
    ("compare_summary", jobs.COMPARE_SUMMARY_SQL, ["table_name", "stat_type", "column_name"]),
    ("difference_series", jobs.DIFFERENCE_SERIES_SQL, ["table_name", "year", "entity"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_comparison_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys, rel=1e-6, abs_tol=1e-9)


def test_pooled_comparison_matches_sql(spark, sf001, duck001):
    keys = ["table_name", "yoi", "sex", "region", "agegroup", "entity", "period_5", "observation_year",
            "full_years_since_entry", "column_name"]
    got = jobs.compare_release_tables(spark, sf001).toPandas()
    want = duck001.execute(jobs.COMPARE_RELEASE_TABLES_SQL).fetchdf()
    fill = {k: -1 for k in keys if k not in ("table_name", "full_years_since_entry", "column_name")}
    fill["full_years_since_entry"] = ""
    got = got.fillna(fill).sort_values(keys).reset_index(drop=True)
    want = want.fillna(fill).sort_values(keys).reset_index(drop=True)
    assert_frames_equal(got, want, keys, rel=1e-6, abs_tol=1e-9)


def test_follow_up_moves_records_once_before_repeating_them(spark):
    records = spark.createDataFrame([], SCHEMAS["tumour_records"])
    plan = follow_up_per_subject(spark.createDataFrame(records.rdd, records.schema), Settings())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_delivered_tables_are_not_read_for_their_types(spark, tmp_path, monkeypatch):
    new, old = tmp_path / "new", tmp_path / "old"
    for folder in (new, old):
        folder.mkdir()
        (folder / "cancer_death_count_dataset.csv").write_text("year;sex;region;agegroup;entity;cancer_death_count\n2010;1;10;13;1;4\n")
        (folder / "general_population_size_dataset.csv").write_text("year;sex;region;agegroup;pop_midyear\n2010;1;10;13;5.5\n")
    monkeypatch.setattr(comparison.compare, "compare_releases", lambda new, old: None)
    monkeypatch.setattr(comparison.compare, "comparison_summary", lambda rows: spark.range(0))
    spark.sparkContext.setJobGroup("reading-bundles", "")
    found = comparison.compare_bundles(spark, str(new), str(old), "1")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("reading-bundles")
    spark.sparkContext.setJobGroup("", "")
    assert found.skipped == [(name, "no comparison rule") for name in ("cancer_death_count_dataset", "general_population_size_dataset")]
