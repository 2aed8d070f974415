SELECT DISTINCT commune AS value FROM station_readings
