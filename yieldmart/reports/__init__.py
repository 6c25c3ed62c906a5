"""Read-only analyses of the feeds and the warehouse tables."""
