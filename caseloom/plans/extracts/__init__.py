"""Merge daily CSV extracts into snapshots and reconcile them with the database."""
