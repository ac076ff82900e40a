SELECT Name, OFFENSE_CODE_GROUP, n, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY Name ORDER BY n DESC) AS rnk FROM (
        SELECT Name, OFFENSE_CODE_GROUP, count(*) AS n FROM incidents WHERE OFFENSE_CODE_GROUP IS NOT NULL GROUP BY ALL))
WHERE rnk <= 3
