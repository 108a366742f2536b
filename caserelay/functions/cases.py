"""Rules that determine which cases are synced and when they are due."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid run_status values. Null means the case has never been sent.
ERROR = "ERROR"
IN_PROGRESS = "IN_PROGRESS"
COMPLETE = "COMPLETE"
RUN_STATUSES = (ERROR, IN_PROGRESS, COMPLETE)

# Only cases whose number starts with this prefix are synced to the external system.
SYNCED_PREFIX = "C"

# Levels of the case category hierarchy, from broadest to most specific.
CATEGORY_LEVELS = ("request_type", "topic", "issue", "sub_issue")
PATH_SEPARATOR = " > "


def has_prefix(prefix: str = SYNCED_PREFIX) -> Column:
    """Return whether ``voc_no`` starts with ``prefix``, where ``_`` and ``%`` are LIKE wildcards.

    A backslash escapes any following character. Spark only allows it before a wildcard or
    another backslash, so all other backslashes are removed from the pattern.
    """
    pattern = re.sub(r"(\\[\\_%])|\\", lambda match: match.group(1) or "", prefix + "%")
    return F.col("voc_no").like(pattern)


def is_out_of_date() -> Column:
    """Flag cases never attempted, updated since the last attempt, failed or in progress.

    The result is never null.
    """
    run_date = F.col("run_date")
    is_incomplete = F.coalesce(
        F.col("run_status").isin(ERROR, IN_PROGRESS), F.lit(False)
    )
    return run_date.isNull() | (run_date < F.col("updated_at")) | is_incomplete


def is_due(prefix: str = SYNCED_PREFIX) -> Column:
    """Return whether the dispatcher should enqueue the case, regardless of soft deletion."""
    return has_prefix(prefix) & is_out_of_date()


def is_claimed() -> Column:
    """Return whether the case's ``run_status`` is ``IN_PROGRESS``. Never null."""
    return F.col("run_status").eqNullSafe(IN_PROGRESS)


def category_path() -> Column:
    """Concatenate a mapping row's category names, skipping nulls but keeping empty strings."""
    return F.concat_ws(PATH_SEPARATOR, *(f"{level}_name" for level in CATEGORY_LEVELS))
