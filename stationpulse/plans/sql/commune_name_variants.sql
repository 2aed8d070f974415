WITH r AS (SELECT DISTINCT ON (reading_id) * FROM station_readings WHERE commune IS NOT NULL),
v AS (
  SELECT upper(regexp_replace(commune, '^\s+|\s+$', '', 'g')) AS folded, commune AS variant, count(*) AS readings
  FROM r GROUP BY commune
)
SELECT folded, variant, readings FROM v
WHERE folded <> '' AND folded IN (SELECT folded FROM v GROUP BY folded HAVING count(*) >= 2)
