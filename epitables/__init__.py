"""epitables: cancer-registry statistics as Spark DataFrame jobs.

From tumour records, delivered death counts, population sizes and life tables the
library computes zero-filled stratified tables (incidence, prevalence, data quality,
rates, net survival), compares two releases cell by cell with Skellam tests and a
Benjamini-Hochberg correction, and reads, writes and publishes release bundles.
Every function maps DataFrames to DataFrames; nothing collects records to the driver.
"""

from epitables.config import Settings

__all__ = ["Settings"]
