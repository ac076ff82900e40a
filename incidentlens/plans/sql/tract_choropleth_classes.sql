WITH tract_n AS (
    SELECT GEOID10, count(*) AS n FROM incident_view GROUP BY GEOID10
),
limits AS (
    SELECT min(n) AS lo, max(n) AS hi, (max(n) - min(n)) / 5.0 AS d FROM tract_n
),
scaled AS (
    SELECT lo, hi, d, pow(10.0, floor(log10(d))) AS p FROM limits
),
stepped AS (
    SELECT lo, hi,
           greatest(round(p * CASE WHEN d / p <= 1.4 THEN 1 WHEN d / p <= 2.8 THEN 2 WHEN d / p <= 7 THEN 5 ELSE 10 END, 9), 1.0) AS step
    FROM scaled
),
classed AS (
    SELECT t.GEOID10, t.n, s.lo, s.hi, s.step,
           floor(s.lo / s.step) * s.step + floor((t.n - floor(s.lo / s.step) * s.step) / s.step) * s.step AS cls,
           ceil(s.hi / s.step) * s.step AS last
    FROM tract_n t, stepped s
)
SELECT GEOID10, n,
       CAST(CASE WHEN lo = hi THEN lo WHEN cls >= last THEN last - step ELSE cls END AS BIGINT) AS class_lo,
       CAST(CASE WHEN lo = hi THEN hi WHEN cls >= last THEN last ELSE cls + step END AS BIGINT) AS class_hi
FROM classed
