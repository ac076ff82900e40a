SELECT INCIDENT_NUMBER, CAST(count(DISTINCT OFFENSE_CODE) AS INTEGER) AS offenses, count(*) AS rows,
       list_sort(list(DISTINCT OFFENSE_CODE) FILTER (WHERE OFFENSE_CODE IS NOT NULL)) AS codes
FROM raw_valid GROUP BY INCIDENT_NUMBER HAVING count(DISTINCT OFFENSE_CODE) >= 2
