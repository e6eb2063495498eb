"""Incrementally update warehouse tables from streams. Late-arriving rows are never dropped."""
