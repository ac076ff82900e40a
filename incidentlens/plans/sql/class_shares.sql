SELECT CRIME_CLASS, n, n / sum(n) OVER () AS share
FROM (SELECT CRIME_CLASS, count(*) AS n FROM incident_view WHERE CRIME_CLASS IS NOT NULL GROUP BY CRIME_CLASS)
