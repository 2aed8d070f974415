SELECT DISTINCT ON (reading_id) reading_id, snapshot_id, fetched_at, received_at, number, name, address,
  address2, commune, lat, lng, status, available_bikes, available_bike_stands, bike_stands, availability,
  last_update, zone
FROM station_readings
