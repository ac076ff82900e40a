SELECT GEOID10, count(*) AS n, list_sort(list(DISTINCT {'x': X, 'y': Y})) AS points FROM incident_view GROUP BY GEOID10
