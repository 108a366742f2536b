SELECT search_prefix, id, voc_no, status
FROM (SELECT *, unnest(['C', 'c', '_24', '%77', 'C\_']) AS search_prefix FROM voc_master)
WHERE voc_no LIKE search_prefix || '%' ESCAPE '\'
