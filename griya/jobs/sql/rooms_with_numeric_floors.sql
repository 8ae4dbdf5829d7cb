SELECT * REPLACE (lantai_numeric AS Lantai) FROM fill_room_defaults
