SELECT * FROM $station_distance
