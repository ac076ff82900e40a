SELECT CAST(date_trunc('month', DATE) AS DATE) AS month, UCR, count(*) AS n FROM incidents WHERE DATE IS NOT NULL GROUP BY ALL
