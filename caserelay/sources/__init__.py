"""I/O for source tables, the versioned store, scratch space and databases."""
