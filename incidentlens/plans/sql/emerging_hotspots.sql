WITH cells AS (
    SELECT t.FID, t.GEOID10, y.YEAR, (SELECT count(*) FROM incidents i WHERE i.GEOID10 = t.GEOID10 AND i.YEAR = y.YEAR) AS n
    FROM tracts t, (SELECT DISTINCT YEAR FROM incidents WHERE YEAR IS NOT NULL) y
),
corners AS (
    SELECT DISTINCT FID, v.x AS x, v.y AS y FROM (SELECT FID, unnest(flatten(flatten(geometry))) AS v FROM tracts)
),
around AS (
    SELECT DISTINCT a.FID AS a, b.FID AS b FROM corners a JOIN corners b ON a.x = b.x AND a.y = b.y
),
stats AS (
    SELECT YEAR, avg(n) AS m, stddev_pop(n) AS d, count(*) AS total FROM cells GROUP BY 1
),
scored AS (
    SELECT c.FID, c.GEOID10, c.YEAR, any_value(c.n) AS n, round((sum(o.n) - count(*) * any_value(m))
           / nullif(any_value(d) * sqrt(count(*) * (any_value(total) - count(*)) / nullif(any_value(total) - 1, 0)), 0), 6) AS z
    FROM cells c JOIN around ON around.a = c.FID JOIN cells o ON o.FID = around.b AND o.YEAR = c.YEAR JOIN stats s ON s.YEAR = c.YEAR
    GROUP BY 1, 2, 3
)
SELECT FID, GEOID10, YEAR, n, z, coalesce(z >= 1.96, false) AS hot,
       coalesce(z >= 1.96, false) AND YEAR > (SELECT min(YEAR) FROM cells)
       AND NOT EXISTS (SELECT 1 FROM scored e WHERE e.FID = scored.FID AND e.YEAR < scored.YEAR AND e.z >= 1.96) AS emerging
FROM scored
