SELECT id, voc_no, status FROM voc_master WHERE voc_no LIKE 'C%'
