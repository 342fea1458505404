"""Read-only jobs that check a snapshot before or after the upgrade."""
