SELECT feature, unnest(grid)::BIGINT AS grid_value
FROM (VALUES ('luas_bangunan', [50, 100, 150, 200, 300, 500]), ('luas_tanah', [50, 100, 150, 200, 300, 500]),
             ('daya_listrik', [1300, 2200, 3500, 5500]), ('kondisi_perabotan', [1, 2])) grids(feature, grid)
