"""Storage-backed jobs: ingest, curation, staging, mart refresh, trajectory loads, SQL views."""
