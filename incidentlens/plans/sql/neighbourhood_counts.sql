SELECT Name, count(*) AS n FROM incidents GROUP BY Name
