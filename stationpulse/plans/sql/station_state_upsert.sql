SELECT number, reading_id, snapshot_id, fetched_at, status, available_bikes, available_bike_stands,
  bike_stands, availability, last_update
FROM (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, received_at DESC, reading_id DESC) AS rn
  FROM station_readings
) WHERE rn = 1
