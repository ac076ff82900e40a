WITH daily AS (SELECT DATE, count(*) AS n FROM clean WHERE DATE IS NOT NULL GROUP BY DATE),
span AS (SELECT min(DATE) AS lo, max(DATE) AS hi FROM daily),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS DATE FROM span),
filled AS (SELECT c.DATE, coalesce(d.n, 0) AS n FROM cal c LEFT JOIN daily d ON d.DATE = c.DATE)
SELECT DATE, n, CASE WHEN count(n) OVER w = 14 THEN avg(n) OVER w END AS avg_14
FROM filled WINDOW w AS (ORDER BY DATE ROWS BETWEEN 6 PRECEDING AND 7 FOLLOWING)
