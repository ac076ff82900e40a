SELECT YEAR, WEEK, count(*) AS n FROM clean WHERE DATE IS NOT NULL GROUP BY ALL
