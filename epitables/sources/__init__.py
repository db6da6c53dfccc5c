"""Readers and writers: declared-schema scans, ingestion with quarantine,
record-delivery merges, release bundles and versioned publication."""
