SELECT DISTRICT, CAST(date_trunc('month', DATE) AS DATE) AS month, count(*) AS n FROM clean WHERE DATE IS NOT NULL GROUP BY ALL
