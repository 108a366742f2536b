"""Loading and maintaining the stored case tables."""
