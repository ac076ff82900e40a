SELECT MONTH, count(*) AS n FROM incident_view GROUP BY MONTH
