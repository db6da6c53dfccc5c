import math

import pytest
from pyspark.sql import functions as F

from epitables.jobs import survival as jobs
from tests.helpers import assert_frames_equal, duck_rows, spark_rows


@pytest.mark.parametrize(
    "name,sql,keys",
    [("survival_cohort", jobs.SURVIVAL_COHORT_SQL, ["record_id"]),
     ("expected_survival", jobs.EXPECTED_SURVIVAL_SQL, ["record_id", "j"])],
)
def test_job_matches_sql(spark, sf001, duck001, name, sql, keys):
    got = spark_rows(getattr(jobs, name)(spark, sf001), keys)
    want = duck_rows(duck001, sql, keys)
    assert_frames_equal(got, want, keys)


def brute_force_cns(patients, p_of, horizon):
    """Pohar Perme life-table estimate by a plain loop over patients and intervals."""
    total_h, out = 0.0, []
    for j in range(horizon):
        wd = wey = wy = 0.0
        for pt in patients:
            t = pt["days"] / 365.25
            if t <= j:
                continue
            s_start = 1.0
            for i in range(j):
                s_start *= p_of(pt, i)
            e = -math.log(p_of(pt, j))
            y = min(t, j + 1.0) - j
            w = 1.0 / (s_start * math.exp(-e / 2))
            d = 1.0 if pt["dead"] and t <= j + 1.0 else 0.0
            wd += w * d
            wey += w * e * y
            wy += w * y
        total_h += (wd - wey) / wy
        out.append(math.exp(-total_h))
    return out


def test_expected_survival_non_increasing(spark, sf001):
    pdf = jobs.expected_survival(spark, sf001).toPandas().dropna().sort_values(["record_id", "j"])
    assert (pdf.groupby("record_id")["expected_survival"].diff().dropna() <= 1e-15).all()


# Tumours made up from the order tables, one per order, usable for survival and of any entity.
ORDER_PATIENTS_SQL = """
WITH b AS (
  SELECT o_orderkey AS k, o_custkey * 8 + o_orderkey % 8 AS s, 1 + o_custkey % 2 AS sex,
         year(o_orderdate) + 7 * (o_orderkey % 3) AS yoi
  FROM orders JOIN customer ON o_custkey = c_custkey
), p AS (
  SELECT *, 1915 + (s * 7) % 73 AS yob, CASE WHEN s % 5 < 2 THEN 2 WHEN s % 37 = 0 THEN 3 ELSE 1 END AS vit_sta,
         max(yoi) OVER (PARTITION BY s) AS last_yoi, row_number() OVER (PARTITION BY s, k % 7 ORDER BY yoi, k) AS nth
  FROM b
), t AS (
  SELECT *, make_date(yoi, 1 + k % 12, 1 + k % 28) AS diagnosed,
         CASE WHEN vit_sta = 1 THEN make_date(2015, 12, 28)
              ELSE make_date(least(2015, last_yoi + s % 7), 1 + s % 12, 28) END AS left_at
  FROM p WHERE yoi - yob < 90 AND k % 17 <> 0 AND k % 47 <> 0 AND k % 97 <> 0 AND nth = 1 AND k % 29 <> 0
)
SELECT k AS record_id, CAST(sex AS INT) AS sex, CAST(yoi AS INT) AS yoi, CAST(yoi - yob AS INT) AS age,
       datediff(left_at, diagnosed) AS follow_up_days, vit_sta = 2 AS dead,
       CAST(greatest(1, least(5, floor((yoi - yob - 25) / 10))) AS INT) AS agegroup_icss
FROM t WHERE left_at > diagnosed
"""
ORDER_LIFE_TABLE_SQL = """
SELECT CAST(y AS INT) AS year, CAST(s AS INT) AS sex, CAST(a AS INT) AS age,
       exp(-2e-5 * (4 - s) * exp(9e-2 * a - 1e-2 * (y - 1995))) AS survival_probability
FROM (SELECT explode(sequence(1995, 2015)) AS y) LATERAL VIEW explode(sequence(1, 2)) AS s LATERAL VIEW explode(sequence(0, 99)) AS a
"""
