SELECT c.GEOID10, c.n, t.FID, t.Name, t.geometry
FROM (SELECT GEOID10, count(*) AS n FROM incident_view GROUP BY GEOID10) c
LEFT JOIN tracts t ON t.GEOID10 = c.GEOID10
