"""The archive bundle: one file per table and log, and metadata of settings and versions."""


def test_release_tables_are_sorted_by_strata(spark, sf001):
    from epitables.jobs.common import SETTINGS, load
    from epitables.plans.release import RELEASE_TABLE_KEYS, RELEASE_TABLE_NAMES, release_tables

    tables = release_tables(
        spark, load(spark, sf001, "tumour_records"), load(spark, sf001, "death_counts"),
        load(spark, sf001, "population_midyear"), load(spark, sf001, "entity_labels"), SETTINGS,
    )
    for stat, keys in RELEASE_TABLE_KEYS.items():
        rows = [tuple(r) for r in tables[RELEASE_TABLE_NAMES[stat]].select(*keys).collect()]
        assert rows == sorted(rows)
