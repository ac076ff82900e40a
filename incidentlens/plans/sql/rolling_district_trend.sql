WITH daily AS (SELECT DISTRICT, DATE, count(*) AS n FROM clean WHERE DATE IS NOT NULL GROUP BY ALL),
span AS (SELECT DISTRICT, min(DATE) AS lo, max(DATE) AS hi FROM daily GROUP BY DISTRICT),
cal AS (SELECT DISTRICT, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS DATE FROM span),
filled AS (SELECT c.DISTRICT, c.DATE, coalesce(d.n, 0) AS n FROM cal c
           LEFT JOIN daily d ON d.DATE = c.DATE AND d.DISTRICT IS NOT DISTINCT FROM c.DISTRICT)
SELECT DISTRICT, DATE, n, CASE WHEN count(n) OVER w = 28 THEN avg(n) OVER w END AS trailing_28
FROM filled WINDOW w AS (PARTITION BY DISTRICT ORDER BY DATE ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
