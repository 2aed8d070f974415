WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings)
SELECT number, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS readings
FROM r WHERE number NOT IN (SELECT number FROM station_catalog WHERE valid_to IS NULL)
GROUP BY number
