SELECT TIME_HOUR, count(*) AS n FROM incident_view GROUP BY TIME_HOUR
