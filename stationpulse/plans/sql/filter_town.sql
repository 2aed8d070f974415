WITH busiest AS (
  SELECT commune FROM station_readings WHERE commune IS NOT NULL
  GROUP BY commune ORDER BY count(*) DESC, commune LIMIT 1
)
SELECT reading_id, number, commune, status, available_bikes, available_bike_stands
FROM station_readings WHERE commune = (SELECT commune FROM busiest)
