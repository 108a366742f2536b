"""Classify queued messages to determine which ones trigger a send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.functions.cases import is_claimed
from caserelay.functions.messages import parse_case_message
from caserelay.operators.skew import lookup_join

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the payload's ``raw_id`` and ``raw_voc_no``, and ``case_id`` if that id is a UUID."""
    # Filters cannot be pushed down through a generator, so each payload is parsed only once.
    fields = F.inline(F.array(parse_case_message(F.col("payload"))))
    return messages.select("*", fields.alias("raw_id", "raw_voc_no", "case_id"))


def get_first_seq_per_case(messages: DataFrame) -> DataFrame:
    """Return each referenced case ``id`` with the ``seq`` of its first message."""
    by_case = parse_messages(messages).groupBy(F.col("case_id").alias("id"))
    return by_case.agg(F.min("seq").alias("seq"))


def find_referenced_cases(messages: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the cases referenced by ``messages``, each with the ``seq`` of its first message."""
    return cases.join(get_first_seq_per_case(messages), "id")


def with_claim_status(messages: DataFrame, referenced_cases: DataFrame) -> DataFrame:
    """Parse messages and join each case's claim status from :func:`find_referenced_cases`.

    ``claimed`` is null if the case does not exist; ``first_seq`` identifies its earliest message.
    """
    claims = referenced_cases.select("id", is_claimed(), "seq").toDF(
        "case_id", "claimed", "first_seq"
    )
    parsed = parse_messages(messages)
    return lookup_join(
        parsed, claims, ["case_id"], keys_like=messages, derive=parse_messages
    )


def classify_messages(messages: DataFrame, referenced_cases: DataFrame) -> DataFrame:
    """Add ``case_id``, a ``verdict`` and its ``destination``: accepted or quarantine.

    One message per claimed case is accepted: its send ends the claim, so later ones in the same
    batch are duplicates. Messages are not deduplicated across batches, as that would block retries.
    """
    verdict = (
        F.when(F.isnull("raw_id") | (F.col("raw_id") == ""), "missing_id")
        .when(F.isnull("case_id"), "malformed_id")
        .when(F.isnull("claimed"), "ghost")
        .when(~F.col("claimed"), "unclaimed")
        .when(F.col("seq") > F.col("first_seq"), "duplicate")
        .otherwise(ACCEPTED)
    )
    classified = with_claim_status(messages, referenced_cases).withColumn(
        "verdict", verdict
    )
    destination = F.when(F.col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE)
    return classified.select(
        *messages.columns, "case_id", "verdict", destination.alias("destination")
    )
