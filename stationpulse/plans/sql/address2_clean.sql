SELECT address2, CASE WHEN address2 IN ('None', '') THEN NULL ELSE address2 END AS clean
FROM (SELECT DISTINCT address2 FROM station_readings)
