"""Sync service cycles: dispatch, delivery and recovery."""
