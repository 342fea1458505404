"""Snapshot readers and writers for exported files, live databases and ledger-backed targets."""
