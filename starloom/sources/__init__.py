"""Data sources and sinks: extract files, warehouse tables and shared scratch storage."""
