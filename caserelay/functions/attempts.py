"""Classification of delivery attempts by HTTP status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caserelay.functions.cases import COMPLETE, ERROR


def is_finished() -> Column:
    """Return whether the attempt finished. False if the worker was stopped mid-attempt."""
    return F.col("finished_at").isNotNull()


def is_accepted() -> Column:
    """Return whether the HTTP status is 2xx, ignoring the response body. Never null."""
    status = F.col("http_status")
    return status.isNotNull() & status.between(200, 299)


def is_delivered() -> Column:
    """Return whether the attempt finished and was accepted."""
    return is_finished() & is_accepted()


def classify_outcome() -> Column:
    """Return the ``run_status`` that results from an attempt."""
    return F.when(is_accepted(), COMPLETE).otherwise(ERROR)
