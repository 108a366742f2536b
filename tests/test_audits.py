"""Test the sync scope and mapping name audits. The malformed case numbers are synthetic."""

from caserelay.plans.audits.content import outdated_mapping_names
from caserelay.plans.audits.scope import near_miss_case_numbers, sends_after_deletion
from tests.rows import CATEGORY_PATH, at, attempt, case, mapping, uid, values


def test_flags_near_miss_case_numbers(spark, tables):
    case_numbers = ["C1", "c1", "\u200b C2", "\u04213", " c", "R1", " ", ""]
    data_dir = tables(
        voc_master=[case(n, voc_no=voc_no) for n, voc_no in enumerate(case_numbers)]
    )
    assert values(near_miss_case_numbers(spark, data_dir).drop("voc_no")) == [
        (uid(1), "lower_case", "C1", True),
        (uid(2), "padded", "C2", False),
        (uid(3), "look_alike", "C3", False),
        (uid(4), "lower_case", "C", False),
    ]


def test_counts_only_deliveries_started_after_deletion(spark, tables):
    attempts = [
        attempt(1, 1, 10),
        attempt(2, 1, 11),
        attempt(2, 1, 11),
        attempt(3, 2, 11),
    ]
    data_dir = tables(
        voc_master=[case(n, is_deleted=n == 1, deleted_at=at(10)) for n in (1, 2)],
        delivery_attempts=[*attempts, attempt(4, 1, 12, http_status=500)],
    )
    assert values(sends_after_deletion(spark, data_dir)) == [
        (uid(1), "C1", at(10), True, 1, at(11))
    ]


def test_flags_outdated_names_only_for_mapping_in_use(spark, tables):
    categories = [
        {
            "id": key,
            "kind": kind,
            "code": key,
            "name": "new",
            "is_active": True,
            "sort_order": 0,
        }
        for kind, key in CATEGORY_PATH.items()
    ]
    mapping_names = {
        "request_type_name": "new",
        "topic_name": "old",
        "issue_name": "new",
    }
    data_dir = tables(
        voc_master=[
            case(1, **CATEGORY_PATH),
            case(2, **CATEGORY_PATH),
            case(3, voc_no="R3", **CATEGORY_PATH),
        ],
        voc_mapping=[mapping(1, **mapping_names), mapping(2)],
        voc_categories=categories,
    )
    assert values(outdated_mapping_names(spark, data_dir)) == [
        (1, "sub_issue", "s", None, "new", 2),
        (1, "topic", "t", "old", "new", 2),
    ]
