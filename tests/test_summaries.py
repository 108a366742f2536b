"""Tests for case summaries, payloads and the SOAP envelope export."""

from caserelay.plans.summaries import cases
from caserelay.sources.store import Store
from tests.rows import (
    CATEGORY_PATH,
    add_file,
    at,
    case,
    detail,
    mapping,
    note,
    status,
    uid,
    values,
)


def test_duplicate_join_keys_fan_out_summary_but_not_payload(spark, tables):
    data_dir = tables(
        voc_master=[case(1, is_deleted=True, **CATEGORY_PATH)],
        voc_detail=[detail(1, 1), detail(2, 1)],
        voc_mapping=[mapping(2), mapping(1, cc_code=None)],
        voc_status=[status(2, cc_maping="B"), status(1, cc_maping="A")],
        voc_tracking=[note(2, 1), note(1, 1), note(3, 1, created_at=at(-1))],
    )
    assert values(cases.case_summary(spark, data_dir), "detail") == ["note 2"] * 8
    assert values(cases.case_payload(spark, data_dir), "cc_code", "cc_maping") == [
        (None, "A")
    ]


def test_null_category_matches_no_mapping(spark, tables):
    data_dir = tables(
        voc_master=[case(1, voc_no="R1", **CATEGORY_PATH | {"sub_issue": None})],
        voc_mapping=[mapping(1, sub_issue_id=None, topic_name="Power")],
    )
    assert values(
        cases.case_summary(spark, data_dir, prefix="R"), "cc_code", "desc"
    ) == [(None, "")]


def test_unmatched_requested_ids_are_reported(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[case(1), case(2)], voc_tracking=[note(1, 1), note(2, 2)]
    )
    ids_df = spark.createDataFrame(
        [(uid(1).upper(),), (uid(1),), (uid(9),), ("x",)], "asked string"
    )
    assert values(
        cases.case_payload(spark, data_dir, work_dir, ids=ids_df), "detail"
    ) == ["note 1"]
    assert values(Store(spark, work_dir).read(cases.UNKNOWN_IDS), "id") == [uid(9), "x"]


def test_export_preserves_line_breaks_and_is_overwritten_on_rerun(
    spark, tables, work_dir
):
    data_dir = tables(voc_master=[case(1)])
    cases.soap_envelope_export(spark, data_dir, work_dir)
    add_file(data_dir, "voc_tracking", [note(1, 1, detail="ไฟ\r\n<ดับ>\n")])
    cases.soap_envelope_export(spark, data_dir, work_dir)

    (exported,) = Store(spark, work_dir).read(cases.ENVELOPES).collect()
    assert "<TrackingDetail>ไฟ\r\n<ดับ>\n</TrackingDetail>" in exported.body
    assert "<TrackingDetail>ไฟ\r\n&lt;ดับ>\n</TrackingDetail>" in exported.escaped_body


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, tables, work_dir
):
    late_update = {"updated_at": at(100)}
    data_dir = tables(
        voc_master=[case(1), case(2), case(3)],
        voc_tracking=[
            note(1, 1),
            note(2, 1, created_at=at(-1), **late_update),
            note(3, 2, **late_update),
        ],
    )
    for expected_changes in (["note 3"], []):
        refreshed_df = cases.summary_incremental_refresh(
            spark, data_dir, work_dir, written_since=at(100)
        )
        assert values(refreshed_df, "detail") == expected_changes
        summary_df = Store(spark, work_dir).read(cases.NOTE_SUMMARY)
        assert values(summary_df, "detail") == [None, "note 1", "note 3"]
