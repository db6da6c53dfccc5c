"""Operators for preparing text corpora: extraction, filtering, de-duplication,
decontamination, mixing, sharding and vector search, each over whole tables."""
