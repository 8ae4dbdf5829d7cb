SELECT * EXCLUDE (kota) FROM power_classes
