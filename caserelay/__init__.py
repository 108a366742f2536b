"""Spark jobs that sync customer-complaint cases to an external system."""

__version__ = "0.1.0"
