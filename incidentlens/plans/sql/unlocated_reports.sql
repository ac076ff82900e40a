SELECT Lat, Long, count(*) AS report_rows FROM incident_reports r
WHERE Lat IS NOT NULL AND Long IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM point_tracts pt WHERE pt.px = r.Long AND pt.py = r.Lat)
GROUP BY Lat, Long
