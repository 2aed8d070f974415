SELECT town, upper(substr(lower(town), 1, 1)) || substr(lower(town), 2) AS label
FROM (SELECT DISTINCT commune AS town FROM station_readings WHERE commune IS NOT NULL)
