SELECT DISTRICT, GEOID10, n, n / sum(n) OVER (PARTITION BY GEOID10) AS share_of_tract
FROM (SELECT DISTRICT, GEOID10, count(*) AS n FROM incidents GROUP BY ALL)
