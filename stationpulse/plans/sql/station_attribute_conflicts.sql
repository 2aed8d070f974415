SELECT number, count(DISTINCT name) AS names, count(DISTINCT address) AS addresses,
  count(DISTINCT commune) AS communes, count(DISTINCT lat) AS lats, count(DISTINCT lng) AS lngs
FROM station_readings GROUP BY number
HAVING greatest(count(DISTINCT name), count(DISTINCT address), count(DISTINCT commune),
                count(DISTINCT lat), count(DISTINCT lng)) >= 2
