SELECT Name, n, shootings, shootings / n AS shooting_rate FROM (
    SELECT Name, count(*) AS n, CAST(sum(CASE WHEN SHOOTING = 'Shooting' THEN 1 ELSE 0 END) AS BIGINT) AS shootings
    FROM incidents GROUP BY Name)
