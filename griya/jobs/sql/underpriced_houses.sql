-- reading house_features as unscored
SELECT Kecamatan AS kecamatan,
       (row_number() OVER (PARTITION BY Kecamatan ORDER BY round(price / prediction, 9), row_seq))::INTEGER AS place,
       row_seq, id_iklan, price, prediction, price / prediction AS price_ratio
FROM predictions
WHERE prediction > price
QUALIFY place <= 10
