SELECT t.GEOID10, t.Name, coalesce(c.n, 0) AS n, p.POP100_RE,
       CASE WHEN p.POP100_RE <> 0 THEN 1000.0 * coalesce(c.n, 0) / p.POP100_RE END AS rate_per_1000
FROM tracts t
LEFT JOIN (SELECT GEOID10, count(*) AS n FROM incidents GROUP BY GEOID10) c ON c.GEOID10 = t.GEOID10
LEFT JOIN tract_profiles p ON p.GEOID10 = t.GEOID10
