SELECT * EXCLUDE (kota) FROM furnishing_classes
