SELECT * REPLACE (IF(row_seq % 5 = 0, NULL, daya_listrik) AS daya_listrik,
                  IF(row_seq % 5 = 0, NULL, furnishing) AS furnishing)
FROM city_houses
