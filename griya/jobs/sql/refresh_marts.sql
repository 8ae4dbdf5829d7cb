SELECT output, Kecamatan, count(*) AS row_count, sum(price)::BIGINT AS price_sum,
       coalesce(sum(LT), 0)::BIGINT AS land_sum, coalesce(sum(LB), 0)::BIGINT AS building_sum,
       count(*) FILTER (is_furnished) AS furnished
FROM (
    SELECT 'bi_mart' AS output, Kecamatan, price, LT, LB, Kondisi = 'Furnished' AS is_furnished FROM build_bi_mart
    UNION ALL
    SELECT 'feature_table', Kecamatan, price, luas_tanah, luas_bangunan, kondisi_perabotan = 2 FROM build_feature_table
)
GROUP BY output, Kecamatan
