"""Structured Streaming jobs: incidence kept current as records arrive, continuous
record ingestion with quarantine, and a live list of undefined cause-of-death
codes. Progress and de-duplication state live in the checkpoint folder, so a
restarted query resumes where it stopped without counting anything twice."""
