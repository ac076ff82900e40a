SELECT CRIME_CLASS, TIME_HOUR, n, n / sum(n) OVER (PARTITION BY CRIME_CLASS) AS share
FROM (SELECT CRIME_CLASS, TIME_HOUR, count(*) AS n FROM incidents GROUP BY ALL)
