SELECT Name, n, population, CASE WHEN population <> 0 THEN 1000.0 * n / population END AS rate_per_1000 FROM (
    SELECT t.Name, CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS n, CAST(sum(p.POP100_RE) AS BIGINT) AS population
    FROM tracts t
    LEFT JOIN (SELECT GEOID10, count(*) AS n FROM incidents GROUP BY GEOID10) c ON c.GEOID10 = t.GEOID10
    LEFT JOIN tract_profiles p ON p.GEOID10 = t.GEOID10
    GROUP BY t.Name)
