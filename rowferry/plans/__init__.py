"""Sequential job orchestration: full upgrades, restarts and their verification."""
