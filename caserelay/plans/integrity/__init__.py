"""Validation and enforcement of the case database's integrity constraints."""
