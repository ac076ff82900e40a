SELECT STREET, n, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT STREET, n, rank() OVER (ORDER BY n DESC) AS rnk
    FROM (SELECT STREET, count(*) AS n FROM clean WHERE STREET IS NOT NULL GROUP BY STREET))
WHERE rnk <= 20
