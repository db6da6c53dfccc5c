"""The release tables and their construction from the registry inputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from epitables.config import Settings
from epitables.operators import counts, prevalence, quality
from epitables.operators.records import write_distinct_records
from epitables.operators.validate import assert_valid, release_input_report
from epitables.plans.survival import SURVIVAL_TABLES, estimates_by_width, survival_table
from epitables.sources import fs
from epitables.sources.tables import write_table

# Table names of a release as stored and sent, by statistic.
RELEASE_TABLE_NAMES = {
    "incidence_counts": "cancer_record_count_dataset",
    "prevalence_by_age": "prevalent_patient_count_dataset",
    "quality_general": "imp_quality_general_statistics_dataset",
    "quality_exclusion": "imp_quality_exclusion_statistics_dataset",
    "quality_survival": "survival_quality_statistics_dataset",
    "death_counts": "cancer_death_count_dataset",
    "population_midyear": "general_population_size_dataset",
}


# Strata of the five statistic tables, in their sort order.
RELEASE_TABLE_KEYS = {
    "incidence_counts": ("yoi", "sex", "region", "agegroup", "entity"),
    "prevalence_by_age": ("sex", "region", "agegroup", "entity", "observation_year", "full_years_since_entry"),
    "quality_general": ("sex", "period_5", "entity", "region"),
    "quality_exclusion": ("sex", "period_5", "entity", "region"),
    "quality_survival": ("sex", "period_5", "entity"),
}

# Record columns the five statistic tables read, and registered_at for rebuilding
# an earlier release. Free-text columns are left out of the written copy.
RELEASE_RECORD_COLUMNS = (
    "record_id", "subject_id", "sex", "region", "yob", "yoi", "agegroup", "period_5", "exit_year", "vit_sta",
    "entity_level_10", "entity_level_20", "entity_level_30", "bod",
    "excl_imp_total", "excl_imp_icd10conversion", "excl_imp_entitymissing", "excl_imp_benign", "excl_imp_duplicate",
    "excl_surv_total", "excl_surv_age", "excl_surv_dco", "excl_surv_autopsy", "excl_surv_negativefou",
    "excluded_multiple", "registered_at",
)


def distinct_release_records(records: DataFrame, folder: str, settings: Settings) -> tuple[DataFrame, Settings]:
    """Write the distinct records with the release columns to `folder` once, and return
    them with settings that let every table skip its own de-duplication."""
    written = write_distinct_records(records, folder, RELEASE_RECORD_COLUMNS)
    return written, settings.with_(records_distinct=True)


def statistic_tables(
    spark: SparkSession,
    records: DataFrame,
    death_counts: DataFrame,
    entity_labels: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    """The five computed tables of a release, keyed by statistic name (lazy)."""
    return {
        "incidence_counts": counts.incidence_counts(spark, records, entity_labels, settings),
        "prevalence_by_age": prevalence.prevalent_counts(spark, records, entity_labels, settings, by_age=True),
        "quality_general": quality.general_quality(spark, records, death_counts, entity_labels, settings),
        "quality_exclusion": quality.exclusion_quality(spark, records, entity_labels, settings),
        "quality_survival": quality.survival_quality(spark, records, entity_labels, settings),
    }


def release_tables(
    spark: SparkSession,
    records: DataFrame,
    death_counts: DataFrame,
    population: DataFrame,
    entity_labels: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    """All seven tables of a release under their stored names: the five statistics plus
    the death counts and population passed through unchanged.

    Each table is sorted by its strata, so written files list cells in stratum order.
    The statistics are bounded by their level grids, so the sort is a small range
    shuffle at the sink; the pass-through tables keep their delivered order.
    """
    tables = statistic_tables(spark, records, death_counts, entity_labels, settings)
    tables = {name: df.orderBy(*RELEASE_TABLE_KEYS[name]) for name, df in tables.items()}
    tables["death_counts"] = death_counts
    tables["population_midyear"] = population
    return {RELEASE_TABLE_NAMES[k]: v for k, v in tables.items()}


# Inputs that each release table is built from.
_COUNTED = ("tumour_records", "entity_labels")
RELEASE_INPUTS: dict[str, tuple[str, ...]] = {
    RELEASE_TABLE_NAMES["incidence_counts"]: _COUNTED,
    RELEASE_TABLE_NAMES["prevalence_by_age"]: _COUNTED,
    RELEASE_TABLE_NAMES["quality_general"]: (*_COUNTED, "death_counts"),
    RELEASE_TABLE_NAMES["quality_exclusion"]: _COUNTED,
    RELEASE_TABLE_NAMES["quality_survival"]: _COUNTED,
    RELEASE_TABLE_NAMES["death_counts"]: ("death_counts", "entity_labels"),
    RELEASE_TABLE_NAMES["population_midyear"]: ("population_midyear",),
    **{name: (*_COUNTED, "life_table") for name in SURVIVAL_TABLES},
}


def release_builders(
    spark: SparkSession, load: Callable[[str], DataFrame], settings: Settings, work: str, survival_subset: Column | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """How to build each of the fifteen release tables, by name.

    Inputs are loaded, and tables that several outputs share are written below `work`, when
    the first output that needs them is built, and only then: the distinct records behind
    the five statistics, and the survival estimates behind the eight survival tables.
    `survival_subset` limits the records behind the survival tables, no others.
    """

    @cache
    def statistics() -> dict[str, DataFrame]:
        records, distinct = distinct_release_records(load("tumour_records"), fs.join(work, "records"), settings)
        return statistic_tables(spark, records, load("death_counts"), load("entity_labels"), distinct)

    @cache
    def estimates() -> dict[int, tuple[DataFrame, DataFrame]]:
        records = load("tumour_records")
        records = records if survival_subset is None else records.where(survival_subset)
        return estimates_by_width(spark, records, load("life_table"), settings, work)

    def survival(name: str) -> DataFrame:
        return survival_table(spark, *estimates()[SURVIVAL_TABLES[name][2]], load("entity_labels"), settings, *SURVIVAL_TABLES[name])

    builders = {RELEASE_TABLE_NAMES[k]: lambda k=k: statistics()[k].orderBy(*RELEASE_TABLE_KEYS[k]) for k in RELEASE_TABLE_KEYS}
    builders |= {RELEASE_TABLE_NAMES[k]: lambda k=k: load(k) for k in ("death_counts", "population_midyear")}
    return builders | {name: lambda name=name: survival(name) for name in SURVIVAL_TABLES}


MANIFEST_SCHEMA = "table_name string, status string, n_rows long"


def write_release(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    folder: str,
    log: list[str] | None = None,
) -> list[tuple[str, str, int | None]]:
    """Write each table, or what its function returns, to `<folder>/<name>` as Parquet; one
    failure does not stop the others.

    A table is first written to a staging folder and renamed into place once its
    write has committed, so `<folder>/<name>` is either absent or complete. A table
    already complete there (from an earlier, stopped run) is kept and not
    recomputed; an incomplete one is moved aside and written again. Returns
    (table_name, status, n_rows) per table, with status 'ok' or 'failed'.
    """
    log = log if log is not None else []
    out = []
    for name, df in tables.items():
        target = fs.join(folder, name)
        try:
            if fs.is_complete(spark, target):
                log.append(f"{name}: already written, kept")
            else:
                tag = uuid.uuid4().hex
                if fs.exists(spark, target):
                    fs.rename(spark, target, f"{target}.incomplete-{tag}")
                    log.append(f"{name}: incomplete folder moved aside")
                staging = f"{target}.staging-{tag}"
                (df() if callable(df) else df).write.mode("errorifexists").parquet(staging)
                if not fs.rename(spark, staging, target):
                    raise RuntimeError(f"could not move {staging} into place")
                log.append(f"{name}: written")
            out.append((name, "ok", spark.read.parquet(target).count()))
        except Exception as exc:
            # Each table reports its own failure; the others are still written.
            log.append(f"{name}: failed: {type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
            out.append((name, "failed", None))
    return out


def produce_release(
    spark: SparkSession,
    load: Callable[[str], DataFrame],
    settings: Settings,
    folder: str,
    work: str,
    names: Sequence[str] | None = None,
    survival_subset: Column | None = None,
    log: list[str] | None = None,
    tolerated: tuple[str, ...] = ("repeated_row",),
) -> DataFrame:
    """Produce the release tables `names`, or all fifteen, under `folder`.

    `load` gives an input by its name; only what the chosen tables need is loaded, checked and
    computed.  An unknown name stops the release before any work, and so do input problems
    other than the `tolerated` rules.  The checks' results are written to
    `<folder>/input_reports`, one part for each run that writes tables.  `work` is a folder
    for shared intermediate tables, a new one for each run.

    Returns the manifest (table_name, status, n_rows).  Rerunning on the same folder
    resumes: tables that are completely written are neither checked nor computed again.
    """
    names = list(RELEASE_INPUTS if names is None else dict.fromkeys(names))
    unknown = [name for name in names if name not in RELEASE_INPUTS]
    if unknown:
        raise ValueError(f"no such release tables: {', '.join(unknown)}")
    missing = [name for name in names if not fs.is_complete(spark, fs.join(folder, name))]
    if missing:
        needed = {i: load(i) for i in dict.fromkeys(i for name in missing for i in RELEASE_INPUTS[name])}
        report = release_input_report(spark, needed, settings)
        report = write_table(spark, report, fs.join(folder, "input_reports", f"run={uuid.uuid4().hex}"))
        assert_valid(report, tolerated)
    builders = release_builders(spark, load, settings, work, survival_subset)
    rows = write_release(spark, {name: builders[name] for name in names}, folder, log)
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
