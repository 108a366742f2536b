"""Cross-batch deduplication and running totals, backed by stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.operators.narrowing import prefilter_if_large
from caserelay.sources.store import Store, Transaction


def in_batch_range(batch: DataFrame, column: str) -> Column:
    """Build a predicate limiting ``column``, an integer or date, to its range in ``batch``.

    Ids, hours and days increase over time, so a scan can skip all but the recent files.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(min_value, max_value)


def filter_new_rows(store: Store, table: str, batch: DataFrame, *key: str) -> DataFrame:
    """Return the distinct rows of ``batch`` whose ``key`` is not in the stored table.

    The first key column should increase over time, and the last should be the most selective.
    Spark's streaming deduplication shuffles all duplicates of a row to one task; this drops them
    before the shuffle.
    """
    deduplicated = batch.distinct()
    if table not in store:
        return deduplicated
    keys_in_range = store.read(table).filter(in_batch_range(batch, key[0])).select(*key)
    candidates = prefilter_if_large(keys_in_range, batch.select(key[-1]))
    return deduplicated.join(candidates, list(key), "left_anti").select(batch.columns)


def append_unseen(
    pending: Transaction, table: str, batch: DataFrame, *key: str
) -> DataFrame:
    """Append and return the rows whose ``key`` is not in the table, so duplicates count once."""
    return pending.append(table, filter_new_rows(pending.store, table, batch, *key))


def add_to_totals(
    pending: Transaction, table: str, counts: DataFrame, key: str
) -> DataFrame:
    """Add a batch's counts to the stored totals, and return the totals that changed."""
    count_columns = counts.drop(key).columns
    stored = pending.store.read_or_empty(table, counts.schema)
    joined = counts.join(
        stored.select(key, F.struct(*count_columns).alias("before")), key, "left"
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("before")[name])
        for name in count_columns
    }
    return pending.upsert(table, joined.withColumns(totals).drop("before"), [key])
