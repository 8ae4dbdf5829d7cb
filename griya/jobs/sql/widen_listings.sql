SELECT * EXCLUDE (names, texts),
       nullif(texts[list_position(names, 'harga')], '') AS harga,
       nullif(texts[list_position(names, 'alamat')], '') AS alamat,
       nullif(texts[list_position(names, 'fasilitas')], '') AS fasilitas,
       nullif(texts[list_position(names, 'carport')], '') AS carport,
       nullif(texts[list_position(names, 'dapur')], '') AS dapur,
       nullif(texts[list_position(names, 'daya_listrik')], '') AS daya_listrik,
       nullif(texts[list_position(names, 'garasi')], '') AS garasi,
       nullif(texts[list_position(names, 'hadap')], '') AS hadap,
       nullif(texts[list_position(names, 'hook')], '') AS hook,
       nullif(texts[list_position(names, 'id_iklan')], '') AS id_iklan,
       nullif(texts[list_position(names, 'jumlah_lantai')], '') AS jumlah_lantai,
       nullif(texts[list_position(names, 'kamar_mandi')], '') AS kamar_mandi,
       nullif(texts[list_position(names, 'kamar_mandi_pembantu')], '') AS kamar_mandi_pembantu,
       nullif(texts[list_position(names, 'kamar_pembantu')], '') AS kamar_pembantu,
       nullif(texts[list_position(names, 'kamar_tidur')], '') AS kamar_tidur,
       nullif(texts[list_position(names, 'kondisi_perabotan')], '') AS kondisi_perabotan,
       nullif(texts[list_position(names, 'kondisi_properti')], '') AS kondisi_properti,
       nullif(texts[list_position(names, 'konsep_dan_gaya_rumah')], '') AS konsep_dan_gaya_rumah,
       nullif(texts[list_position(names, 'lebar_jalan')], '') AS lebar_jalan,
       nullif(texts[list_position(names, 'luas_bangunan')], '') AS luas_bangunan,
       nullif(texts[list_position(names, 'luas_tanah')], '') AS luas_tanah,
       nullif(texts[list_position(names, 'material_bangunan')], '') AS material_bangunan,
       nullif(texts[list_position(names, 'material_lantai')], '') AS material_lantai,
       nullif(texts[list_position(names, 'pemandangan')], '') AS pemandangan,
       nullif(texts[list_position(names, 'ruang_makan')], '') AS ruang_makan,
       nullif(texts[list_position(names, 'ruang_tamu')], '') AS ruang_tamu,
       nullif(texts[list_position(names, 'sertifikat')], '') AS sertifikat,
       nullif(texts[list_position(names, 'sumber_air')], '') AS sumber_air,
       nullif(texts[list_position(names, 'tahun_di_renovasi')], '') AS tahun_di_renovasi,
       nullif(texts[list_position(names, 'tahun_dibangun')], '') AS tahun_dibangun,
       nullif(texts[list_position(names, 'terjangkau_internet')], '') AS terjangkau_internet,
       nullif(texts[list_position(names, 'tipe_properti')], '') AS tipe_properti
FROM named_values
