SELECT * FROM freehold_houses WHERE kota = ' Tangerang'
