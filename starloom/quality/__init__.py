"""Data quality checks: extract profiling, load reconciliation and key integrity."""
