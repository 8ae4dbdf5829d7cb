SELECT row_seq, h.batch_id, h.id_iklan, h.kota,
       {price: h.price, Kecamatan: h.kecamatan, komplek: h.komplek, Listrik: trunc(v.power)::BIGINT, Lantai: h.Lantai,
        KM: h.KM, KMP: h.KMP, KP: h.KP, KT: h.KT, Kondisi: v.furnishing, kondisi_properti: h.kondisi_properti,
        LB: h.luas_bangunan, LT: h.luas_tanah, carport_garage: h.parking} AS mart,
       coalesce(h.price < 10000 AND v.power < 20000 AND h.KM < 10 AND h.Lantai <= 4 AND h.KMP <= 2 AND h.KP <= 2
                AND h.KT <= 20 AND h.luas_bangunan <= 1000 AND h.luas_tanah <= 1000, false) AS kept
FROM city_houses h JOIN imputed_values v USING (row_seq)
