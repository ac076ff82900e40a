SELECT YEAR, count(*) AS n FROM incident_view GROUP BY YEAR
