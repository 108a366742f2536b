"""Test column defaults, constraints and foreign keys, using non-case tables where possible."""

from dataclasses import replace
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from caserelay.operators.constraints import duplicate_keys, missing_parents
from caserelay.operators.defaults import GeneratedDefault, fill_defaults
from caserelay.operators.referential import (
    ReferentialAction,
    ForeignKey,
    propagate_delete,
)
from caserelay.operators.updates import update_by_key
from caserelay.plans.cycles.dispatching import dispatch_cycle
from caserelay.plans.integrity import checks, propagation
from caserelay.sources.rules import FOREIGN_KEYS, REQUESTS
from caserelay.sources.store import Store
from caserelay.workspace import Workspace
from tests.doubles import stopped_at_commit
from tests.rows import case, change, request, uid, values


@pytest.fixture
def staff(spark):
    people = [("a", 1), ("b", 2), ("c", None), ("d", 9), ("e", 9)]
    return {
        "offices": spark.createDataFrame([(1,), (2,), (3,)], "id int"),
        "people": spark.createDataFrame(people, "name string, office int"),
    }


def test_update_by_key_sets_nulls_and_rejects_unknown_keys(spark, staff):
    updates_df = spark.createDataFrame(
        [("a", None), ("z", 1)], "name string, office int"
    )
    updated_df, rejected_df = update_by_key(staff["people"], updates_df, "name")
    assert values(updated_df, "office") == [None, None, 2, 9, 9]
    assert values(rejected_df) == [("z", 1)]
    with pytest.raises(ValueError, match="floor"):
        update_by_key(staff["people"], updates_df.toDF("name", "floor"), "name")


def test_fill_defaults_supports_literal_and_generated_values(spark):
    df = spark.createDataFrame(
        [
            (1, None, None, ["id", "active"]),
            (2, 50, None, None),
            (3, None, False, ["id"]),
        ],
        "line int, id bigint, active boolean, left_out array<string>",
    )
    defaults = {
        "id": GeneratedDefault.NEXT_INTEGER,
        "active": True,
        "day": GeneratedDefault.NOW,
        "token": GeneratedDefault.NEW_UUID,
    }
    stored_df = spark.range(8)
    filled_df = fill_defaults(
        df,
        defaults,
        row_key="line",
        now=F.lit("today"),
        omitted="left_out",
        stored=stored_df,
    )
    assert values(filled_df, "line", "id", "active", "day") == [
        (1, 8, True, "today"),
        (2, 50, None, "today"),
        (3, 9, False, "today"),
    ]
    tokens = values(filled_df, "token")
    assert [UUID(token).version for token in set(tokens)] == [4] * 3
    assert values(filled_df, "token") == tokens


def test_duplicate_check_ignores_composite_keys_containing_null(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, None), (1, None)], "a int, b int"
    )
    assert values(duplicate_keys(df, ["a", "b"])) == [(1, 1, 2)]


def test_orphans_are_counted_by_foreign_key_value(staff):
    orphans_df = missing_parents(staff.get, [ForeignKey("people", "office", "offices")])
    assert values(orphans_df) == [("people", "office", "9", 2)]


@pytest.mark.parametrize(
    ("action", "outcome", "offices", "peoples_offices"),
    [
        (ReferentialAction.CASCADE, "deleted", [2], [None, 2, 9, 9]),
        (ReferentialAction.SET_NULL, "deleted", [2], [None, None, 2, 9, 9]),
        (ReferentialAction.RESTRICT, "blocked", [1, 2], [None, 1, 2, 9, 9]),
    ],
)
def test_on_delete_actions(spark, staff, action, outcome, offices, peoples_offices):
    keys_df = spark.createDataFrame([(1,), (1,), (3,), (9,), (None,)], "id int")
    foreign_key = ForeignKey("people", "office", "offices", action)
    outcomes_df, updated_tables = propagate_delete(
        staff.get, "offices", keys_df, [foreign_key]
    )
    assert values(outcomes_df) == [(1, outcome), (3, "deleted"), (9, "unknown")]
    assert values(updated_tables["offices"], "id") == offices
    assert values((staff | updated_tables)["people"], "office") == peoples_offices


def test_cascade_delete_of_cases_and_requests_is_atomic(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[case(1), case(2)],
        voc_type_change_request=[request(1, 1), request(2, 2)],
        case_changes=[change(1, 1, op="DELETE")],
    )

    def read_stored_ids() -> list[list[str]]:
        workspace = Workspace(spark, data_dir, work_dir)
        return [
            values(workspace.table(name), "id") for name in ("voc_master", REQUESTS)
        ]

    with stopped_at_commit():
        propagation.delete_cases_cascade(spark, data_dir, work_dir)
    assert read_stored_ids() == [[uid(1), uid(2)]] * 2
    propagation.delete_cases_cascade(spark, data_dir, work_dir)
    assert read_stored_ids() == [[uid(2)]] * 2


def test_sub_issue_delete_nulls_references_unless_restricted(spark, tables, work_dir):
    data_dir = tables(
        voc_categories=[
            {"id": key, "kind": "sub_issue", "is_active": False} for key in "ab"
        ],
        voc_type_change_request=[
            request(1, 1, current_sub_issue_id="a", new_sub_issue_id="b"),
            request(2, 1, current_sub_issue_id="b"),
        ],
    )
    propagation.delete_categories_restrict(spark, data_dir, work_dir)
    store = Store(spark, work_dir)
    assert values(store.read("voc_categories"), "id") == ["b"]
    assert values(store.read(REQUESTS), "current_sub_issue_id") == [None, "b"]


@pytest.mark.parametrize(
    ("action", "outcome", "key"),
    [
        (ReferentialAction.CASCADE, "applied", 7),
        (ReferentialAction.RESTRICT, "blocked", 1),
    ],
)
def test_key_change_is_cascaded_or_restricted(
    spark, tables, work_dir, action, outcome, key
):
    data_dir = tables(
        voc_master=[case(1)],
        voc_type_change_request=[request(1, 1)],
        case_changes=[change(1, 7, op="REKEY", old_id=uid(1))],
    )
    dispatch_cycle(spark, data_dir, work_dir)
    foreign_keys = [
        replace(foreign_key, on_update=action) for foreign_key in FOREIGN_KEYS
    ]
    outcomes_df = propagation.propagate_key_change(
        spark, data_dir, work_dir, foreign_keys=foreign_keys
    )

    workspace = Workspace(spark, data_dir, work_dir)
    assert values(outcomes_df, "outcome") == [outcome]
    assert values(workspace.cases(), "id", "run_status") == [(uid(key), "IN_PROGRESS")]
    assert values(workspace.table(REQUESTS), "voc_master_id") == [uid(key)]


def test_invalid_rows_are_stored_separately_from_valid_rows(spark, tables, work_dir):
    checks.check_columns(
        spark, tables(voc_master=[case(1), case(2, run_status="?")]), work_dir
    )
    checked_df = Store(spark, work_dir).read("checked_voc_master")
    assert values(checked_df, "voc_no", "failing") == [("C1", False), ("C2", True)]
