WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
),
latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
),
sent_values AS (
    SELECT c.id, c.voc_no, coalesce(cc_code, '') AS cc_code, coalesce(path, '') AS "desc",
        c.status, coalesce(n.detail, '') AS detail
    FROM voc_master c
    LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
    LEFT JOIN latest_note n ON n.voc_master_id = c.id
),
texts AS (
    SELECT id, voc_no, [voc_no, cc_code, "desc", status, detail] AS plain,
        [replace(replace(replace(v, '&', '&amp;'), '<', '&lt;'), ']]>', ']]&gt;')
            FOR v IN plain] AS safe
    FROM sent_values
)
SELECT id, printf('<?xml version="1.0" encoding="utf-8"?>
<soap:Envelope xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xmlns:xsd="http://www.w3.org/2001/XMLSchema" xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">
  <soap:Body>
    <VocData>
      <VocNo>%s</VocNo>
      <CcCode>%s</CcCode>
      <Description>%s</Description>
      <Status>%s</Status>
      <TrackingDetail>%s</TrackingDetail>
    </VocData>
  </soap:Body>
</soap:Envelope>', safe[1], safe[2], safe[3], safe[4], safe[5]) AS body
FROM texts
