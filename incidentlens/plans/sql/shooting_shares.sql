SELECT SHOOTING, n, n / sum(n) OVER () AS share
FROM (SELECT SHOOTING, count(*) AS n FROM incident_view WHERE SHOOTING IS NOT NULL GROUP BY SHOOTING)
