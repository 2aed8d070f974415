SELECT DISTINCT commune AS town FROM station_readings WHERE commune IS NOT NULL
