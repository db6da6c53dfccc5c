"""Comparing stored releases and writing the maintainers' report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.operators import compare
from epitables.plans.release import RELEASE_TABLE_NAMES
from epitables.sources import bundle, fs
from epitables.sources.tables import SCHEMAS

# Delivered tables that a release passes on, by far its largest: finding out their column
# types would read them whole.
DELIVERED_SCHEMAS = {RELEASE_TABLE_NAMES[k]: SCHEMAS[k] for k in ("death_counts", "population_midyear")}


@dataclass
class BundleComparison:
    summary: DataFrame
    comparisons: DataFrame
    # Name of each table left out, and why: 'new release only', 'old release only' or
    # 'no comparison rule'.
    skipped: list[tuple[str, str]]


def compare_bundles(spark: SparkSession, new_folder: str, old_folder: str, old_version: str) -> BundleComparison:
    """Read two bundles, compare every comparable table both contain, pool the
    p-values, and summarise with the old version attached. Tables found in one
    bundle only, and those without a comparison rule, are listed in `skipped`."""
    new_tables, _ = bundle.read_bundle(spark, new_folder, DELIVERED_SCHEMAS)
    old_tables, _ = bundle.read_bundle(spark, old_folder, DELIVERED_SCHEMAS)
    by_stored = {v: k for k, v in RELEASE_TABLE_NAMES.items()}
    new, old, skipped = {}, {}, []
    for name in sorted(set(new_tables) | set(old_tables)):
        if name == "metadata":
            continue
        spec_name = by_stored.get(name, name)
        if name not in old_tables:
            skipped.append((name, "new release only"))
        elif name not in new_tables:
            skipped.append((name, "old release only"))
        elif spec_name not in compare.TABLE_SPECS:
            skipped.append((name, "no comparison rule"))
        else:
            new[spec_name], old[spec_name] = new_tables[name], old_tables[name]
    rows = compare.compare_releases(new, old)
    summary = compare.comparison_summary(rows).withColumn("old_version", F.lit(old_version))
    return BundleComparison(summary, rows, skipped)


def write_comparison_report(
    spark: SparkSession, folder: str, summary: DataFrame, series: DataFrame, new_version: str, old_version: str
) -> DataFrame:
    """Write `summary_v<new>_vs_v<old>.csv` and `difference_series_v<new>_vs_v<old>.csv`;
    returns file_name and data rows per file."""
    tag = f"_v{new_version}_vs_v{old_version}"
    rows = []
    for name, df in [("summary", summary), ("difference_series", series)]:
        file_name = f"{name}{tag}.csv"
        rows.append((file_name, bundle.write_table_csv(df, fs.join(folder, file_name))))
    return spark.createDataFrame(rows, "file_name string, n_rows long")
