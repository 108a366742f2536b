"""Test the physical plan properties that the jobs need in order to scale to large tables."""

import re

import pytest

from caserelay.catalog import all_jobs

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, str(data_root / "sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_summary_pushes_down_prefix_filter_and_prunes_columns(plan_of):
    plan = plan_of("case_summary")
    assert "StringStartsWith(voc_no,C)" in plan
    assert "ReadSchema: struct<voc_master_id:string>" in plan
    assert "created_by" not in plan
    assert extract_plan_operators(plan).count("Scan") == 5


def test_only_lookup_tables_are_broadcast_at_scale(plan_of, as_if_huge):
    assert (
        extract_plan_operators(plan_of("case_summary")).count("BroadcastExchange") == 2
    )


def test_latest_entries_are_partially_aggregated_before_single_shuffle(plan_of):
    operators = extract_plan_operators(plan_of("latest_entries"))
    assert operators.count("Exchange") == 1
    assert operators.index("SortAggregate") < operators.index("Exchange")


def test_oldest_due_cases_uses_top_k_without_sort_or_shuffle(plan_of):
    operators = extract_plan_operators(plan_of("oldest_due_cases"))
    assert "TakeOrderedAndProject" in operators
    assert not {"Sort", "Exchange"} & set(operators)


def test_message_filter_parses_json_only_once(plan_of):
    assert plan_of("messages_with_id").count("from_json") == 1


def test_documents_are_rendered_without_python_udfs(plan_of):
    assert not re.search(
        "Python|Arrow|Pandas",
        " ".join(extract_plan_operators(plan_of("case_documents"))),
    )


@pytest.mark.parametrize(
    "name", ["note_at_send_time", "pacing_audit", "status_transitions"]
)
def test_windows_over_skewed_keys_are_partitioned_by_slice(plan_of, as_if_huge, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)


def test_note_text_is_excluded_from_sliced_operators(plan_of, as_if_huge):
    operators = plan_of("note_at_send_time").split("\n\n")
    sliced_operators = [operator for operator in operators if "_slice" in operator]
    assert sliced_operators
    assert not any("detail#" in operator for operator in sliced_operators)


def test_status_transitions_does_not_rescan_tracking_table(plan_of, as_if_huge):
    assert "voc_tracking" not in plan_of("status_transitions")
