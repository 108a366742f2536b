"""Test row-level column expressions. Malformed inputs are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from caserelay.functions import times
from caserelay.functions.attempts import classify_outcome
from caserelay.functions.cases import category_path, has_prefix, is_due
from caserelay.functions.envelope import soap_envelope
from caserelay.functions.keys import numeric_key, uuid_key
from caserelay.functions.messages import parse_case_message, job_message
from caserelay.functions.replies import classify_reply
from tests.rows import at, uid

PAYLOAD_SCHEMA = (
    "voc_no string, cc_code string, desc string, status string, detail string"
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, schema="text string"):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_is_due_checks_prefix_run_date_and_run_status(evaluate):
    expected = {
        ("C1", at(0), None, None): True,
        ("C2", at(0), at(-0.001), "COMPLETE"): True,
        ("C3", at(0), at(0), "COMPLETE"): False,
        ("C4", at(0), at(0.001), "COMPLETE"): False,
        ("C5", at(0), at(0.001), "ERROR"): True,
        ("C6", at(0), at(0.001), "IN_PROGRESS"): True,
        ("C7", at(0), at(0.001), None): False,
        ("C8", at(0), None, "COMPLETE"): True,
        ("R9", at(0), None, None): False,
        ("c10", at(0), None, None): False,
    }
    schema = "voc_no string, updated_at timestamp_ntz, run_date timestamp_ntz, run_status string"
    assert evaluate(is_due(), expected, schema) == list(expected.values())


@pytest.mark.parametrize(
    ("prefix", "matches"),
    [
        ("_1", ["C1", "🙂1"]),
        ("\\C", ["C1", "C_2", "C%", "C\\3"]),
        ("C\\", ["C%"]),
        ("C\\_", ["C_2"]),
        ("C\\\\", ["C\\3"]),
        ("%2", ["C_2"]),
    ],
)
def test_has_prefix_handles_wildcards_and_escapes(evaluate, prefix, matches):
    voc_numbers = ["C1", "🙂1", "C_2", "C%", "C\\3"]
    assert evaluate(has_prefix(prefix), voc_numbers, "voc_no string") == [
        n in matches for n in voc_numbers
    ]


def test_category_path_skips_nulls_and_keeps_empty_strings(evaluate):
    schema = "request_type_name string, topic_name string, issue_name string, sub_issue_name string"
    names = [("a", None, "", "d"), (None, None, None, None)]
    assert evaluate(category_path(), names, schema) == ["a >  > d", ""]


@pytest.mark.parametrize("escape", [True, False])
def test_typical_envelope_is_identical_with_and_without_escaping(evaluate, escape):
    payload = ("C1", None, "Complaint > Power", "OPEN", "ไฟดับ")
    (body,) = evaluate(soap_envelope(escape), [payload], PAYLOAD_SCHEMA)
    assert body.split("\n") == [
        '<?xml version="1.0" encoding="utf-8"?>',
        '<soap:Envelope xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"'
        ' xmlns:xsd="http://www.w3.org/2001/XMLSchema"'
        ' xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">',
        "  <soap:Body>",
        "    <VocData>",
        "      <VocNo>C1</VocNo>",
        "      <CcCode></CcCode>",
        "      <Description>Complaint > Power</Description>",
        "      <Status>OPEN</Status>",
        "      <TrackingDetail>ไฟดับ</TrackingDetail>",
        "    </VocData>",
        "  </soap:Body>",
        "</soap:Envelope>",
    ]


def test_escaped_values_round_trip_through_xml_parser(evaluate):
    notes = [
        "<a&b>",
        "]]>",
        "&amp;",
        "</TrackingDetail><Status>X</Status>",
        "{voc_no} %s",
    ]
    bodies = evaluate(
        soap_envelope(), [("C1", "", "", "", note) for note in notes], PAYLOAD_SCHEMA
    )
    assert [
        ElementTree.fromstring(body).findtext(".//TrackingDetail") for body in bodies
    ] == notes


def test_uuid_keys(evaluate):
    texts = [
        uid(1).upper(),
        f"{uid(1)}\n",
        f" {uid(1)}",
        uid(1).replace("-", ""),
        "",
        None,
    ]
    assert evaluate(uuid_key(F.col("text")), texts) == [uid(1), *[None] * 5]


def test_numeric_keys(evaluate):
    texts = [
        " 007 ",
        "9" * 18,
        "1" * 19,
        "",
        "-1",
        "+1",
        "1.0",
        "1e2",
        "๑",
        "1\n",
        None,
    ]
    assert evaluate(numeric_key(F.col("text")), texts) == [7, 10**18 - 1, *[None] * 9]


def test_job_message_matches_stdlib_json_encoder(evaluate):
    names = [
        None,
        "",
        "ไทย🙂/\u2028",
        "".join(map(chr, range(128))),
        "\\u001F",
        "\\\x1f\\\\u000B",
    ]
    expected = [
        json.dumps(
            {"jobId": 1, "name": name}, separators=(",", ":"), ensure_ascii=False
        )
        for name in names
    ]
    assert evaluate(job_message(F.lit(1), F.col("text")), names) == expected


def test_parse_case_message_requires_a_single_valid_json_object(evaluate):
    expected = {
        ' {"x": {"vocMasterId": "no"}, "vocMasterId": "\\u0061"}\n': "a",
        '{"vocMasterId": 12}': "12",
        '{"vocMasterId": "a"} trailing': None,
        '{"vocMasterId": "a"}]': None,
        '{"vocMasterId": "a"},{}': None,
        '{"vocMasterId": "a"},null]': None,
        '{"vocMasterId": "a"},{}]}': None,
        '{"vocMasterId": "a"},{"vocNo":""}]}': None,
        '{"vocMasterId": "a", "vocNo": "C': None,
        '{"vocMasterId": "a", "n": NaN}': None,
        '[{"vocMasterId": "a"}]': None,
        "{'vocMasterId': 'a'}": None,
        '{"VOCMASTERID": "a"}': None,
    }
    actual = evaluate(parse_case_message(F.col("text"))["vocMasterId"], expected)
    assert actual == list(expected.values())


def test_parse_case_message_matches_stdlib_json_parser(evaluate):
    key = "abcdef00-0000-4000-8000-000000000001"
    texts = [
        key,
        key.upper(),
        "",
        "C1",
        "ไฟ🙂",
        "\\u0041",
        '\\"',
        "\\",
        "\t",
        '","vocNo":"',
        '"}',
    ]
    payloads = [f'{{"vocMasterId":"{a}","vocNo":"{b}"}}' for a in texts for b in texts]

    def parse_with_stdlib(payload: str) -> tuple | None:
        try:
            raw_id, voc_no = json.loads(payload).values()
        except ValueError:
            return None
        return raw_id, voc_no, key if raw_id.lower() == key else None

    assert evaluate(parse_case_message(F.col("text")), payloads) == list(
        map(parse_with_stdlib, payloads)
    )


def test_only_2xx_completes_a_case(evaluate):
    actual = evaluate(classify_outcome(), [199, 200, 299, 300, None], "http_status int")
    assert actual == ["ERROR", "COMPLETE", "COMPLETE", "ERROR", "ERROR"]


def test_classify_reply_detects_soap_faults_and_malformed_xml(evaluate):
    def build_reply(body: str) -> str:
        return f'<e:Envelope xmlns:e="urn:test"><e:Body>{body}</e:Body></e:Envelope>'

    no_fault = (None, None, None)
    unreadable = ("unreadable", None, None)
    fault_string = "<faultstring>\n a &lt; <![CDATA[<b>]]> ไฟ\u00a0\t</faultstring>"
    expected = {
        build_reply(f"<e:Fault><faultcode/>{fault_string}</e:Fault>"): (
            "soap_fault",
            "",
            "a < <b> ไฟ\u00a0",
        ),
        build_reply("<Fault/><Fault><faultcode>2</faultcode></Fault>"): (
            "soap_fault",
            None,
            None,
        ),
        build_reply("<Ack><Fault/></Ack><!-- <Fault/> -->"): no_fault,
        "<Other><Body><Fault/></Body></Other>": no_fault,
        build_reply("<Fault/>")[:-3]: unreadable,
        build_reply("") + "<again/>": unreadable,
        "<html><br></html>": unreadable,
        "<a>&nbsp;</a>": unreadable,
        " ": unreadable,
    }
    assert evaluate(classify_reply(F.col("text")), expected) == list(expected.values())


def test_time_functions_ignore_session_timezone_dst_gap(evaluate):
    before_gap, in_gap = (
        times.timestamp_literal(datetime(2024, 3, 10, h, 30)) for h in (1, 2)
    )
    hour = times.hour_start(times.hour_number(in_gap))
    expression = F.struct(hour, times.millis_between(before_gap, in_gap))
    assert evaluate(expression, [""]) == [(datetime(2024, 3, 10, 2), 3_600_000)]


def test_timezone_aware_timestamp_is_converted_to_utc(evaluate):
    timestamp = datetime(2024, 1, 1, 7, tzinfo=timezone(timedelta(hours=7)))
    assert evaluate(times.timestamp_literal(timestamp), [""]) == [datetime(2024, 1, 1)]
