"""Default values, column constraints and foreign keys for the case tables."""

from caserelay.functions.cases import RUN_STATUSES
from caserelay.functions.changes import MAX_RUN_STATUS, MAX_STATUS, MAX_VOC_NO
from caserelay.operators.constraints import ColumnRule
from caserelay.operators.defaults import GeneratedDefault
from caserelay.operators.referential import ReferentialAction, ForeignKey

REQUESTS = "voc_type_change_request"

CASE_DEFAULTS = {
    "created_at": GeneratedDefault.NOW,
    "updated_at": GeneratedDefault.NOW,
    "is_deleted": False,
}
JOB_DEFAULTS = {"id": GeneratedDefault.NEXT_INTEGER}

CASE_RULES = (
    ColumnRule("id", required=True),
    ColumnRule("voc_no", required=True, max_chars=MAX_VOC_NO),
    ColumnRule("status", required=True, max_chars=MAX_STATUS),
    ColumnRule("created_at", required=True),
    ColumnRule("updated_at", required=True),
)
SYNC_STATE_RULES = (
    ColumnRule("run_status", max_chars=MAX_RUN_STATUS, allowed=RUN_STATUSES),
)

# Foreign keys enforced by the case database. Deletes and key updates propagate only through these.
FOREIGN_KEYS = (
    ForeignKey(REQUESTS, "voc_master_id", "voc_master", ReferentialAction.CASCADE),
    ForeignKey(
        REQUESTS,
        "current_request_type_id",
        "voc_categories",
        ReferentialAction.SET_NULL,
    ),
    ForeignKey(
        REQUESTS, "current_topic_id", "voc_categories", ReferentialAction.SET_NULL
    ),
    ForeignKey(
        REQUESTS, "current_issue_id", "voc_categories", ReferentialAction.SET_NULL
    ),
    ForeignKey(
        REQUESTS, "current_sub_issue_id", "voc_categories", ReferentialAction.SET_NULL
    ),
    ForeignKey(
        REQUESTS, "new_request_type_id", "voc_categories", ReferentialAction.RESTRICT
    ),
    ForeignKey(REQUESTS, "new_topic_id", "voc_categories", ReferentialAction.RESTRICT),
    ForeignKey(REQUESTS, "new_issue_id", "voc_categories", ReferentialAction.RESTRICT),
    ForeignKey(
        REQUESTS, "new_sub_issue_id", "voc_categories", ReferentialAction.RESTRICT
    ),
)

# Foreign keys that the sync relies on. Most are not enforced anywhere, so they are audited.
AUDITED_FOREIGN_KEYS = (
    ForeignKey("voc_detail", "voc_master_id", "voc_master"),
    ForeignKey("voc_tracking", "voc_master_id", "voc_master"),
    ForeignKey(REQUESTS, "voc_master_id", "voc_master"),
    ForeignKey("voc_master", "main_voc_master_id", "voc_master"),
    ForeignKey("voc_master", "source_complaint_id", "voc_master"),
    ForeignKey("voc_master", "sub_issue", "voc_categories"),
    ForeignKey("voc_mapping", "sub_issue_id", "voc_categories"),
    ForeignKey(REQUESTS, "new_sub_issue_id", "voc_categories"),
    ForeignKey("voc_categories", "parent_id", "voc_categories"),
)
