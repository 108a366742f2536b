"""Column defaults, which a database applies on insert and Parquet does not."""

from collections.abc import Mapping
from enum import Enum, auto
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.operators.numbering import number_rows


class GeneratedDefault(Enum):
    """Non-literal defaults that are generated at insert time."""

    NOW = auto()
    NEW_UUID = auto()
    NEXT_INTEGER = auto()


Default = GeneratedDefault | bool | int | str


def is_omitted(column: str, omitted: str = "omitted") -> Column:
    """Check whether the array column ``omitted`` lists ``column``. A null array counts as empty."""
    return F.array_contains(omitted, column).eqNullSafe(True)


def fill_defaults(
    rows: DataFrame,
    defaults: Mapping[str, Default],
    *,
    row_key: str,
    now: Column | None = None,
    omitted: str | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls.

    A column is omitted if it is missing from ``rows`` or listed in the array column ``omitted``.
    ``row_key`` must be unique and defines the insertion order, ``now`` is the insertion timestamp,
    and auto-increment values continue from the maximum in ``stored``.
    """
    for column, default in defaults.items():
        if column not in rows.columns:
            use_default, provided = F.lit(True), F.lit(None)
        elif omitted:
            use_default = is_omitted(column, omitted)
            provided = F.col(column)
        else:
            continue

        if default is GeneratedDefault.NEXT_INTEGER:
            max_value = (
                0 if stored is None else stored.agg(F.max(column)).first()[0] or 0
            )
            rows = number_rows(
                rows, [~use_default, row_key], "_next", start=max_value + 1
            ).rows
            value = F.col("_next")
        elif default is GeneratedDefault.NEW_UUID:
            value = _generate_uuid(F.col(row_key))
        elif default is GeneratedDefault.NOW:
            if now is None:
                raise ValueError(f"the default of {column} needs the time of insertion")
            value = now
        else:
            value = F.lit(default)
        rows = rows.withColumn(
            column, F.when(use_default, value).otherwise(provided)
        ).drop("_next")
    return rows


def _generate_uuid(row_key: Column) -> Column:
    """Generate a version 4 UUID that differs between runs but is stable across task retries."""
    digest = F.sha2(F.concat(F.lit(uuid4().hex), row_key.cast("string")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
