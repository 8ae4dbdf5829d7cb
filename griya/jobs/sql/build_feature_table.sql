SELECT * EXCLUDE (code) FROM (SELECT DISTINCT * EXCLUDE (row_seq, id_iklan) FROM house_features)
