"""Maintenance jobs for a loaded warehouse. All are safe to rerun, even after a partial failure."""
