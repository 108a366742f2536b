"""Batch jobs, grouped by subject area.

Every job is a function of ``(spark, data_dir, work_dir=None)`` that returns a DataFrame; its
options are keyword arguments. A sibling ``.sql`` file of the same name provides an independent
reference implementation in DuckDB SQL, and the tests check that both produce the same result.
"""

from datetime import datetime

# The snapshot timestamp, which jobs use as the current time unless overridden.
SNAPSHOT_TIME = datetime(2024, 2, 1)
