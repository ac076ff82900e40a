WITH yearly AS (
    SELECT OFFENSE_CODE_GROUP, YEAR, count(*) AS n FROM incidents WHERE DATE IS NOT NULL GROUP BY ALL
)
SELECT a.OFFENSE_CODE_GROUP, a.YEAR, a.n, coalesce(b.n, 0) AS prev_n, (a.n - b.n) / b.n AS change
FROM yearly a
LEFT JOIN yearly b ON b.OFFENSE_CODE_GROUP IS NOT DISTINCT FROM a.OFFENSE_CODE_GROUP AND b.YEAR = a.YEAR - 1
