SELECT status, CASE WHEN status = 'OPEN' THEN 'Open' ELSE 'Closed' END AS label
FROM (SELECT DISTINCT status FROM station_readings)
