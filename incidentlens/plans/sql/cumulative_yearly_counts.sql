SELECT OFFENSE_CODE_GROUP, DATE, n,
       CAST(sum(n) OVER (PARTITION BY OFFENSE_CODE_GROUP, year(DATE) ORDER BY DATE) AS BIGINT) AS cum_n
FROM (SELECT OFFENSE_CODE_GROUP, DATE, count(*) AS n FROM incidents WHERE DATE IS NOT NULL GROUP BY ALL)
