WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
inside AS (
    SELECT OFFENSE_CODE_GROUP AS g, CAST(date_trunc('month', DATE) AS DATE) AS month FROM incidents WHERE DATE BETWEEN '2015-01-01' AND '2024-12-31'
),
counted AS (
    SELECT k.g, m.month, (SELECT count(*) FROM inside i WHERE i.month = m.month AND i.g IS NOT DISTINCT FROM k.g) AS n
    FROM (SELECT DISTINCT g FROM inside) k, months m
),
trended AS (
    SELECT c.*, CASE WHEN month BETWEEN '2015-07-01' AND '2024-06-01' THEN (
        SELECT sum(CASE WHEN abs(datediff('month', o.month, c.month)) = 6 THEN o.n / 2 ELSE o.n END) / 12 FROM counted o
        WHERE o.g IS NOT DISTINCT FROM c.g AND abs(datediff('month', o.month, c.month)) <= 6) END AS trend
    FROM counted c
),
cycle AS (
    SELECT g, month(month) AS m, avg(n - trend) AS e FROM trended GROUP BY 1, 2
),
centred AS (
    SELECT g, m, e - avg(e) OVER (PARTITION BY g) AS s FROM cycle
)
SELECT t.g AS OFFENSE_CODE_GROUP, month, n, trend, round(s, 6) AS seasonal, round(n - s, 6) AS adjusted
FROM trended t JOIN centred c ON c.g IS NOT DISTINCT FROM t.g AND c.m = month(t.month)
