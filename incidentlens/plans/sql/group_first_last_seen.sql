SELECT OFFENSE_CODE_GROUP, count(*) AS n, min(DATE) AS first_date, max(DATE) AS last_date,
       count(DISTINCT DATE) AS active_days
FROM incidents GROUP BY OFFENSE_CODE_GROUP
