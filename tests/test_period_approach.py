"""Net survival by the period approach against SQL and a loop over patients."""

import datetime as dt
import math
import random

import pytest

from epitables.jobs import survival as jobs
from tests.helpers import assert_frames_equal, duck_rows, spark_rows

KEYS = ["sex", "entity", "agegroup_icss", "survival_years"]


def test_job_matches_sql(spark, sf01):
    from tests.conftest import duck

    got = spark_rows(jobs.net_survival_period_approach(spark, sf01), KEYS)
    assert got.cns.notna().sum() > 100
    assert_frames_equal(got, duck_rows(duck(sf01), jobs.NET_SURVIVAL_PERIOD_APPROACH_SQL, KEYS), KEYS)


def by_patient(patients, probability, after, until, years):
    """cns after each year, and the patients who leave for want of a probability."""
    sums, left = [[0.0, 0.0, 0.0] for _ in range(years)], set()
    for p in patients:
        start, end = (after - p["diagnosed"]).days / 365.25, min(p["days"], (until - p["diagnosed"]).days) / 365.25
        expected = 0.0
        for j in range(years):
            at_risk = min(end, j + 1) - max(start, j)
            chance = probability(p, j)
            if not chance:
                if any(min(end, k + 1) > max(start, k) for k in range(j, years)):
                    left.add(p["id"])
                break
            e = -math.log(chance)
            if at_risk > 0:
                w = math.exp(expected + e / 2)
                died = p["dead"] and end == p["days"] / 365.25 and j < end <= j + 1
                sums[j] = [a + b for a, b in zip(sums[j], (w * died, w * e * at_risk, w * at_risk))]
            expected += e
    out, total = [], 0.0
    for d, e, y in sums:
        total = total + (d - e) / y if y and total is not None else None
        out.append(None if total is None else math.exp(-total))
    return out, left
