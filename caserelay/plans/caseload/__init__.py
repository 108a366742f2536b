"""Caseload reports: activity, status transitions and links between cases."""
