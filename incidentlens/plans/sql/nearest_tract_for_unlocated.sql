WITH unlocated AS (
    SELECT DISTINCT Lat, Long FROM incident_reports r
    WHERE Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = 0 AND Long = 0)
      AND NOT EXISTS (SELECT 1 FROM point_tracts pt WHERE pt.px = r.Long AND pt.py = r.Lat)
),
named_edges AS (
    SELECT e.a_x, e.a_y, e.b_x, e.b_y, t.GEOID10 FROM tract_edges e JOIN tracts t ON t.FID = e.FID
),
projected AS (
    SELECT u.Lat, u.Long, e.GEOID10, e.a_x, e.a_y, e.b_x - e.a_x AS dx, e.b_y - e.a_y AS dy,
           least(greatest(CASE WHEN (e.b_x - e.a_x) * (e.b_x - e.a_x) + (e.b_y - e.a_y) * (e.b_y - e.a_y) > 0
                               THEN ((u.Long - e.a_x) * (e.b_x - e.a_x) + (u.Lat - e.a_y) * (e.b_y - e.a_y))
                                    / ((e.b_x - e.a_x) * (e.b_x - e.a_x) + (e.b_y - e.a_y) * (e.b_y - e.a_y))
                               ELSE 0.0 END, 0.0), 1.0) AS s
    FROM unlocated u, named_edges e
),
distances AS (
    SELECT Lat, Long, GEOID10,
           sqrt((Long - (a_x + s * dx)) * (Long - (a_x + s * dx)) + (Lat - (a_y + s * dy)) * (Lat - (a_y + s * dy))) AS d
    FROM projected
),
nearest AS (
    SELECT Lat, Long, min(d) AS dmin FROM distances GROUP BY Lat, Long
)
SELECT n.Lat, n.Long, min(x.GEOID10) AS GEOID10, n.dmin AS distance
FROM nearest n JOIN distances x ON x.Lat = n.Lat AND x.Long = n.Long AND x.d <= n.dmin + 1e-12
GROUP BY n.Lat, n.Long, n.dmin
