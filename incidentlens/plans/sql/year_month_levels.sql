SELECT YEAR_MONTH, CAST(dense_rank() OVER (ORDER BY month) AS INTEGER) AS ordinal FROM (
    SELECT YEAR_MONTH, min(CAST(date_trunc('month', DATE) AS DATE)) AS month FROM incidents WHERE DATE IS NOT NULL GROUP BY YEAR_MONTH)
