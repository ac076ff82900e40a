SELECT DATE, n,
       CASE WHEN count(n) OVER w = 14 THEN avg(n) OVER w END AS MOV_AVG
FROM (SELECT DATE, count(*) AS n FROM offense_view GROUP BY DATE)
WINDOW w AS (ORDER BY DATE ROWS BETWEEN 6 PRECEDING AND 7 FOLLOWING)
