SELECT row_seq,
       string_split(alamat, ',')[1] AS kecamatan,
       string_split(alamat, ',')[2] AS kota,
       coalesce(regexp_matches(lower(fasilitas), 'lapangan|gym|jogging|playground|one gate system'), false)::BIGINT
           AS komplek,
       (carport IS NOT NULL OR garasi IS NOT NULL)::BIGINT AS parking,
       CASE WHEN lower(kondisi_perabotan) IN ('unfurnished', 'butuh renovasi') THEN 'Unfurnished'
            WHEN lower(kondisi_perabotan)
                 IN ('furnished', 'semi furnished', 'bagus', 'bagus sekali', 'baru', 'sudah renovasi') THEN 'Furnished'
       END AS furnishing,
       IF(lower(kondisi_properti) IN ('unfurnished', 'butuh renovasi'), 'Butuh renovasi', 'Bagus') AS kondisi_properti
FROM staged_listings
