"""Sales reports built from warehouse tables or their previews."""
