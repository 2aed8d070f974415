SELECT availability,
  CASE availability WHEN 'Vert' THEN 'Green' WHEN 'Bleu' THEN 'Blue'
                    WHEN 'Orange' THEN 'Orange' WHEN 'Gris' THEN 'Grey' END AS label,
  count(*) AS readings
FROM (SELECT DISTINCT ON (reading_id) * FROM station_readings)
GROUP BY availability
