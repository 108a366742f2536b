SELECT * FROM voc_master
