"""JSON serialization and parsing for case queue and job queue messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caserelay.functions.keys import uuid_key

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches messages in the dispatcher's exact format that contain no JSON escape sequences.
_PLAIN_MESSAGE_PATTERN = (
    r'\A\{"vocMasterId":"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"'
    r',"vocNo":"\w*+"\}\z'
)
_PLAIN_ID_START = len('{"vocMasterId":"') + 1
_PLAIN_ID_LENGTH = 36
_JSON_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"

# Control characters whose JSON escape sequence contains a hex letter (A-F).
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def compact_json(**fields: Column) -> Column:
    """Serialize fields as a compact JSON object, keeping nulls and using lowercase hex escapes."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    text = F.to_json(record, {"ignoreNullFields": "false"})
    # Temporarily replace escaped backslashes with NUL, which never appears unescaped in JSON,
    # so that literal text resembling an escape sequence is not modified.
    escapes = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_CONTROL_CODES
    ]
    for old, new in [("\\\\", "\0"), *escapes, ("\0", "\\\\")]:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def case_message(case_id: Column, voc_no: Column) -> Column:
    """Build the message that tells a worker to send a case."""
    return compact_json(vocMasterId=case_id, vocNo=voc_no)


def job_message(job_id: Column, name: Column) -> Column:
    """Build the message enqueued by the guarded job service."""
    return compact_json(jobId=job_id, name=name)


def job_run_message(job_id: Column) -> Column:
    """Build the message enqueued by the unguarded job route."""
    return F.to_json(F.struct(job_id.alias("id")))


def parse_case_message(payload: Column) -> Column:
    """Parse the top-level ``vocMasterId`` and ``vocNo`` into a struct, with a derived ``case_id``.

    Returns null unless the payload is a single JSON object. Nearly all messages come from the
    dispatcher and take a substring fast path, as JSON parsing is slow, especially on invalid input.
    """
    case_id = F.substring(payload, _PLAIN_ID_START, _PLAIN_ID_LENGTH)
    voc_no = F.substring_index(F.substring_index(payload, '"', -2), '"', 1)
    fast_path = F.when(
        payload.rlike(_PLAIN_MESSAGE_PATTERN), _message_struct(case_id, voc_no, case_id)
    )
    return fast_path.when(
        payload.rlike(_JSON_OBJECT_PATTERN), _parse_json_fields(payload)
    )


def _parse_json_fields(payload: Column) -> Column:
    """Parse the payload as a single JSON object, rejecting trailing content.

    Spark ignores anything after a JSON value, so the payload is parsed in a two-element array
    ending with a sentinel. The sentinel contains the payload's own hash, so a payload cannot
    forge it and close the array early.
    """
    digest = F.sha2(payload, 256)
    parsed_array = F.from_json(
        F.concat(F.lit("["), payload, F.lit(',{"vocNo":"'), digest, F.lit('"}]')),
        "array<struct<vocMasterId: string, vocNo: string>>",
        STRICT_JSON,
    )

    def extract_message(items: Column) -> Column:
        raw_id = items[0]["vocMasterId"]
        has_sentinel = (F.size(items) == 2) & (F.get(items, 1)["vocNo"] == digest)
        return F.when(
            has_sentinel, _message_struct(raw_id, items[0]["vocNo"], uuid_key(raw_id))
        )

    # Bind the array to a lambda variable so the JSON is parsed once rather than per reference.
    return F.transform(F.array(parsed_array), extract_message)[0]


def _message_struct(raw_id: Column, voc_no: Column, case_id: Column) -> Column:
    return F.struct(
        raw_id.alias("vocMasterId"), voc_no.alias("vocNo"), case_id.alias("case_id")
    )
