SELECT month, n, shootings, shootings / n AS shooting_share FROM (
    SELECT CAST(date_trunc('month', DATE) AS DATE) AS month, count(*) AS n,
           CAST(sum(CASE WHEN SHOOTING = 'Shooting' THEN 1 ELSE 0 END) AS BIGINT) AS shootings
    FROM incidents WHERE DATE IS NOT NULL GROUP BY ALL)
