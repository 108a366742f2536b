"""Declared schemas of the source tables. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "voc_master": """
        id string, voc_no string, status string,
        request_type string, topic string, issue string, sub_issue string,
        created_at timestamp_ntz, updated_at timestamp_ntz,
        is_deleted boolean, deleted_at timestamp_ntz,
        main_voc_master_id string, source_complaint_id string,
        run_date timestamp_ntz, run_status string
    """,
    "voc_detail": """
        id string, voc_master_id string, first_name string, last_name string,
        phone string, email string, meter_number string, contact_postal string,
        details string, severity_level smallint, completed_date timestamp_ntz,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "voc_tracking": """
        id string, voc_master_id string, status string, detail string,
        created_at timestamp_ntz, updated_at timestamp_ntz, created_by string,
        forwarded_from string, forwarded_to string, customer_overall_rating int
    """,
    "voc_mapping": """
        id bigint, cc_code string,
        request_type_id string, request_type_name string, topic_id string, topic_name string,
        issue_id string, issue_name string, sub_issue_id string, sub_issue_name string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "voc_status": """
        id bigint, status_th string, mapping_topic string, status_en string,
        group_status string, is_cus_visible boolean, cc_maping string
    """,
    "voc_categories": """
        id string, kind string, parent_id string, code string, name string,
        is_active boolean, sort_order int
    """,
    "voc_type_change_request": """
        id string, voc_master_id string,
        current_request_type_id string, current_topic_id string,
        current_issue_id string, current_sub_issue_id string,
        new_request_type_id string, new_topic_id string,
        new_issue_id string, new_sub_issue_id string,
        description string, status string,
        created_at timestamp_ntz, approved_at timestamp_ntz, rejected_at timestamp_ntz
    """,
    "case_changes": """
        change_id bigint, received_at timestamp_ntz, op string, id string, old_id string,
        voc_no string, status string,
        request_type string, topic string, issue string, sub_issue string,
        created_at timestamp_ntz, updated_at timestamp_ntz,
        is_deleted boolean, omitted array<string>
    """,
    "queue_messages": "seq bigint, enqueued_at timestamp_ntz, payload string",
    "delivery_attempts": """
        attempt_id bigint, message_seq bigint, voc_master_id string, worker string,
        started_at timestamp_ntz, finished_at timestamp_ntz,
        reply_ms int, http_status int, error_text string, response_body string
    """,
    "job_records": "id bigint, name string, status string, is_run boolean",
    "job_requests": """
        request_id bigint, received_at timestamp_ntz, verb string, via string,
        job_ref string, name string
    """,
}

# The tables from which a case's summary is built.
CASE_TABLES = ("voc_master", "voc_detail", "voc_tracking", "voc_mapping", "voc_status")


def get_declared_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[name])
