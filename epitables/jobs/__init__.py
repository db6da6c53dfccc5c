"""Ready-made jobs: each takes a SparkSession and the folder holding the input
tables (`<name>.parquet`) and returns the result DataFrame of one statistic or
release step with the default release settings."""
