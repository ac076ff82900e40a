WITH daily AS (SELECT DATE, count(*) AS n FROM incidents WHERE DATE IS NOT NULL GROUP BY DATE),
span AS (SELECT min(DATE) AS lo, max(DATE) AS hi FROM daily),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS DATE FROM span),
filled AS (SELECT c.DATE, coalesce(d.n, 0) AS n FROM cal c LEFT JOIN daily d ON d.DATE = c.DATE),
scored AS (SELECT DATE, n, count(n) OVER w AS k, avg(n) OVER w AS baseline_mean, stddev_pop(n) OVER w AS baseline_sd
           FROM filled WINDOW w AS (ORDER BY DATE ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT DATE, n, baseline_mean, baseline_sd FROM scored WHERE k = 28 AND n > baseline_mean + 3 * baseline_sd
