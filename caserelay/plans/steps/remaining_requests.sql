SELECT * FROM voc_type_change_request
WHERE voc_master_id NOT IN (
    SELECT id FROM voc_master JOIN case_changes USING (id) WHERE op = 'DELETE'
)
