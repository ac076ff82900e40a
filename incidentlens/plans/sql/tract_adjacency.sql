WITH v AS (
    SELECT DISTINCT FID, unnest(ring).x AS x, unnest(ring).y AS y FROM tract_rings
)
SELECT a.FID AS FID_a, b.FID AS FID_b, CAST(count(*) AS INTEGER) AS shared_vertices
FROM v a JOIN v b ON a.x = b.x AND a.y = b.y AND a.FID < b.FID GROUP BY ALL
