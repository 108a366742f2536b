SELECT 'voc_master' AS table_name, column_name, unnest(facts) FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            max_chars: CASE WHEN typeof(max(COLUMNS(*))) = 'VARCHAR'
                THEN max(length(COLUMNS(*)::VARCHAR))::INTEGER END
        } AS "\0" FROM voc_master
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
UNION ALL
SELECT 'voc_detail' AS table_name, column_name, unnest(facts) FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            max_chars: CASE WHEN typeof(max(COLUMNS(*))) = 'VARCHAR'
                THEN max(length(COLUMNS(*)::VARCHAR))::INTEGER END
        } AS "\0" FROM voc_detail
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
UNION ALL
SELECT 'voc_tracking' AS table_name, column_name, unnest(facts) FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            max_chars: CASE WHEN typeof(max(COLUMNS(*))) = 'VARCHAR'
                THEN max(length(COLUMNS(*)::VARCHAR))::INTEGER END
        } AS "\0" FROM voc_tracking
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
UNION ALL
SELECT 'voc_mapping' AS table_name, column_name, unnest(facts) FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            max_chars: CASE WHEN typeof(max(COLUMNS(*))) = 'VARCHAR'
                THEN max(length(COLUMNS(*)::VARCHAR))::INTEGER END
        } AS "\0" FROM voc_mapping
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
UNION ALL
SELECT 'voc_status' AS table_name, column_name, unnest(facts) FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            max_chars: CASE WHEN typeof(max(COLUMNS(*))) = 'VARCHAR'
                THEN max(length(COLUMNS(*)::VARCHAR))::INTEGER END
        } AS "\0" FROM voc_status
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
