"""Endpoint and per-case delivery reports derived from the attempt log."""
