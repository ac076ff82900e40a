WITH RECURSIVE tract_n AS (
    SELECT t.FID, t.GEOID10, coalesce(c.n, 0) AS n
    FROM tracts t LEFT JOIN (SELECT GEOID10, count(*) AS n FROM incidents GROUP BY 1) c ON c.GEOID10 = t.GEOID10
),
hot AS (
    SELECT * FROM tract_n WHERE n >= 2 * (SELECT median(n) FROM tract_n)
),
vertices AS (
    SELECT DISTINCT FID, unnest(ring).x AS x, unnest(ring).y AS y FROM tract_rings
),
hot_links AS (
    SELECT DISTINCT a.FID AS u, b.FID AS v
    FROM vertices a JOIN vertices b ON a.x = b.x AND a.y = b.y AND a.FID <> b.FID
    WHERE a.FID IN (SELECT FID FROM hot) AND b.FID IN (SELECT FID FROM hot)
),
reach(src, dst) AS (
    SELECT FID, FID FROM hot
    UNION
    SELECT r.src, l.v FROM reach r JOIN hot_links l ON l.u = r.dst
),
zones AS (
    SELECT src AS FID, min(dst) AS zone FROM reach GROUP BY src
)
SELECT h.FID, h.GEOID10, h.n, z.zone,
       CAST(count(*) OVER (PARTITION BY z.zone) AS INTEGER) AS zone_tracts,
       CAST(sum(h.n) OVER (PARTITION BY z.zone) AS BIGINT) AS zone_n
FROM hot h JOIN zones z ON z.FID = h.FID
