WITH rows AS (SELECT Name, DAY_OF_WEEK, TIME_HOUR FROM incidents WHERE DAY_OF_WEEK IS NOT NULL AND TIME_HOUR BETWEEN 0 AND 23),
names AS (SELECT DISTINCT Name FROM rows),
days AS (SELECT unnest(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']) AS DAY_OF_WEEK),
hours AS (SELECT CAST(range AS INTEGER) AS TIME_HOUR FROM range(24))
SELECT n.Name, d.DAY_OF_WEEK, h.TIME_HOUR,
       (SELECT count(*) FROM rows r WHERE r.Name IS NOT DISTINCT FROM n.Name AND r.DAY_OF_WEEK = d.DAY_OF_WEEK AND r.TIME_HOUR = h.TIME_HOUR) AS n
FROM names n, days d, hours h
