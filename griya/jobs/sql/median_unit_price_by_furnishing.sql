SELECT row_seq, kecamatan, furnishing, unit_price, coalesce(median_unit_price, unit_price) AS median_unit_price
FROM city_houses LEFT JOIN furnishing_class_medians USING (kecamatan, furnishing)
