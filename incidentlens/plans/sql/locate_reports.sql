SELECT r.INCIDENT_NUMBER, r.Lat, r.Long, t.FID, t.GEOID10, t.Name
FROM incident_reports r
JOIN point_tracts pt ON r.Long = pt.px AND r.Lat = pt.py
JOIN tracts t ON t.FID = pt.FID
WHERE r.Lat IS NOT NULL AND r.Long IS NOT NULL
