"""ML models for planning and improving the sync.

A job that is given a ``work_dir`` persists its fitted model there. With ``retrain=False``, it
scores with the persisted model instead of retraining.
"""
