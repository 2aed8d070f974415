WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings),
c AS (
  SELECT reading_id, number,
    CASE
      WHEN commune IS NULL OR regexp_full_match(commune, '\s*') THEN 'missing_commune'
      WHEN status IS NULL OR status NOT IN ('OPEN', 'CLOSED') THEN 'bad_status'
      WHEN NOT coalesce(regexp_full_match(available_bikes, '\s*[0-9]+\s*'), false) THEN 'bad_bikes'
      WHEN NOT coalesce(regexp_full_match(available_bike_stands, '\s*[0-9]+\s*'), false) THEN 'bad_stands'
      WHEN NOT coalesce(regexp_full_match(lat, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') AND regexp_full_match(lng, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) THEN 'bad_position'
      WHEN NOT coalesce(regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(last_update, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_update'
    END AS reason
  FROM r
)
SELECT reading_id, number, reason FROM c WHERE reason IS NOT NULL
