"""Multi-table plans: building a release, validating its inputs, comparing two
releases and writing the results, with per-table failure reporting."""
