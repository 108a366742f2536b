"""Audit jobs that detect existing and potential sync errors."""
