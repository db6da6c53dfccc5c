import datetime as dt

import pytest
from pyspark.sql import functions as F

from epitables.config import Settings
from epitables.operators import atlas, delay, second_cancer, vital_status


def test_vital_status_of_each_source(spark):
    """People made up for the test: subject, status, exit year and year of diagnosis of each record."""
    rows = [
        (1, 2, 2010, 2005), (1, 2, 2010, 2005), (2, 1, 2022, 2001), (3, 2, 2012, 2011), (3, 2, 2014, 2013), (4, 1, 2022, 2000),
        (4, 3, 2015, 2000), (5, 3, 2015, 2000), (6, 2, None, 2000), (7, None, None, 2000), (None, 2, 2010, 2000), (8, 2, 2011, 2012),
    ]
    records = spark.createDataFrame(rows, "subject_id long, vit_sta int, exit_year int, yoi int")
    certificates = spark.createDataFrame([(1, 2010), (1, 2010), (2, 2020), (8, 2010), (None, 2000), (99, 2000)], "subject_id long, year int")
    got = {r.subject_id: tuple(r)[1:] for r in vital_status.reconciled(records, certificates).collect()}
    assert got == {
        1: (2, 2010, "both", False, False),
        2: (2, 2020, "certificate", False, False),
        3: (2, 2014, "records", True, False),
        4: (1, None, "none", False, False),
        5: (3, None, "none", False, False),
        6: (2, None, "records", False, False),
        7: (3, None, "none", False, False),
        8: (2, 2010, "both", True, True),
    }
    assert vital_status.reconciled(records.limit(0), certificates).count() == 0


def test_delay_and_growth(spark):
    at = lambda *args: dt.datetime(*args, tzinfo=dt.timezone.utc)
    times = [(at(2000, 5, 1), 0), (at(2001, 9, 30, 23, 59, 59), 0), (at(2001, 10, 1), 1), (at(2002, 9, 30), 1), (at(2005, 12, 31), 5)]
    for zone in ("UTC", "Pacific/Kiritimati"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = spark.createDataFrame(times, "t timestamp, delay int")
            assert rows.where(delay.registration_delay(F.col("t"), F.lit(2000)) != F.col("delay")).count() == 0
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Followed for one extract: 2020 and 2021, 10 records at once and 5 a year later.
    cells = spark.createDataFrame([(1, 2020, 0, 4), (1, 2020, 1, 5), (1, 2021, 0, 6), (1, 2022, 0, 50), (2, 2020, 2, 1)], "entity int, yoi int, delay int, n long")
    got = {(r.entity, r.k): r.growth for r in delay.growth(cells, 2020, 2022).collect()}
    assert got == {(1, 1): 1.5, (1, 2): 1.0, (2, 1): 1.0, (2, 2): 1.0}


def test_second_cancers_by_hand(spark):
    """People made up for the test; the rate is 1,000 per 100,000 everywhere, and unknown in 2012 for entity 200."""
    rows = [
        (1, 1, 2010, 1, 1950, 2013, 100, 0), (1, 1, 2010, 1, 1950, 2013, 100, 0), (2, 1, 2012, 1, 1950, 2013, 200, 0),
        (3, 1, 2010, 1, 1950, 2013, 200, 0), (4, 1, 2014, 1, 1950, 2013, 200, 0), (5, 1, 2012, 1, 1950, 2013, 200, 1),
        (6, 2, 2020, 2, 2020, 2022, 200, 0), (7, 3, 2010, 1, None, 2022, 100, 0), (8, 3, 2012, 1, 1950, 2022, 100, 0), (9, None, 2000, 1, 1950, 2022, 100, 0),
    ]
    records = spark.createDataFrame(rows, "record_id long, subject_id long, yoi int, sex int, yob int, exit_year int, entity_level_30 int, excl_imp_total int")
    rates = [(y, s, a, e, None if (y, e) == (2012, 200) else 1000.0) for y in range(1990, 2023) for s in (1, 2) for a in range(1, 19) for e in (100, 200)]
    rates = spark.createDataFrame(rates, "year int, sex int, agegroup int, entity int, incidence double")
    hierarchy = spark.createDataFrame([(100,), (200,)], "entity_level_30 int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in second_cancer.second_cancers(spark, records, rates, hierarchy, Settings()).collect()}
    assert len(got) == 8
    assert got[100, 100, 1] == (3, 0, pytest.approx(0.03), 0.0)
    assert got[100, 200, 1] == (3, 1, None, None)
    assert got[200, 200, 2] == (2, 0, pytest.approx(0.02), 0.0)
    assert got[200, 100, 1] == (0, 0, 0.0, None)


def test_atlas_positions_and_missing_people(spark):
    """One sex and two age groups; region 11 has twice the national rate, region 12 lacks a year of population."""
    settings = Settings(sexes=(1,), agegroups=(1, 2))
    per_year = {10: 100, 11: 200, 12: 100}
    cells = spark.createDataFrame(
        [(y, 1, r, a, 990, n, None if (r, y) == (12, 2020) else 10000.0 * a) for y in range(2018, 2023) for r, n in per_year.items() for a in (1, 2)],
        "year int, sex int, region int, agegroup int, entity int, n_cases long, pop_midyear double",
    )
    weights = atlas.standard_population(cells.select("year", "sex", "region", "agegroup", "pop_midyear"), 2018, settings)
    got = {r.region: r for r in atlas.regional_rates(cells, "n_cases", weights, (2018,), settings).collect()}
    # Weights 1 and 2, rates 1,000 and 500 per 100,000.
    assert got[10].adjusted == pytest.approx((1000 + 2 * 500) / 3) and got[10].position == "same" and got[10].ratio == 1
    assert got[11].ratio == pytest.approx(2) and got[11].position == "above" and got[11].cases == 2000
    assert (got[12].cases, got[12].adjusted, got[12].standard_error, got[12].ratio, got[12].position) == (1000, None, None, None, None)
