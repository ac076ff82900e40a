SELECT p.py AS Lat, p.px AS Long, CAST(p.k AS INTEGER) AS tracts, p.geoids, c.report_rows FROM (
    SELECT pt.px, pt.py, count(*) AS k, list_sort(list(t.GEOID10)) AS geoids
    FROM point_tracts pt JOIN tracts t ON t.FID = pt.FID GROUP BY pt.px, pt.py HAVING count(*) >= 2) p
JOIN (SELECT Lat, Long, count(*) AS report_rows FROM incident_reports GROUP BY Lat, Long) c
  ON c.Lat = p.py AND c.Long = p.px
