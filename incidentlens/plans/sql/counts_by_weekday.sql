SELECT DAY_OF_WEEK, count(*) AS n FROM incident_view GROUP BY DAY_OF_WEEK
