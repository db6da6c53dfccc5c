import pytest

from epitables.config import Settings
from epitables.jobs import compare as compare_jobs
from epitables.operators import compare

CELL = ["year", "sex", "region", "agegroup", "entity"]


def test_added_and_removed_records_explain_each_cell(spark):
    """Between two releases a record came, one went, and one moved to another region."""
    columns = ("record_id long, yoi int, sex int, region int, agegroup int, diagnosis_date date, registered_at timestamp, "
               "excl_imp_total int, entity_level_10 int, entity_level_20 int, entity_level_30 int")

    def release(*rows):
        return spark.createDataFrame([(i, 2010, 1, region, 9, None, None, excluded, 990, None, 100) for i, region, excluded in rows], columns)

    old = release((1, 11, 0), (2, 11, 0), (3, 11, 0), (4, 12, 1))
    new = release((1, 11, 0), (1, 11, 0), (3, 12, 0), (4, 12, 0), (5, None, 0))
    cells = spark.createDataFrame([(2010, 1, r, 9, e) for r in (10, 11, 12) for e in (100, 990)], "yoi int, sex int, region int, agegroup int, entity int")
    got = compare.records_behind_cells(cells, new, old, Settings()).where("entity = 100")
    assert {(r.region, r.record_id, r.change) for r in got.collect()} == {
        (10, 2, "removed"), (10, 4, "added"), (10, 5, "added"), (11, 2, "removed"), (11, 3, "removed"), (12, 3, "added"), (12, 4, "added"),
    }


def test_flagged_cells_add_up(spark, sf001):
    flagged = compare_jobs.compare_counts(spark, sf001).where("p_value_bh < 0.05").toPandas()
    found = compare_jobs.records_behind_flagged_cells(spark, sf001).toPandas()
    keys = ["yoi", "sex", "region", "agegroup", "entity"]
    sums = found.assign(n=found.change.map({"added": 1, "removed": -1})).groupby(keys).n.sum()
    assert sums.to_dict() == flagged.set_index(keys).stat_value.to_dict()
