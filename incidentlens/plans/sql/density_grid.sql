SELECT CAST(floor(LONG * 256) AS BIGINT) AS cell_x, CAST(floor(LAT * 256) AS BIGINT) AS cell_y, count(*) AS n
FROM clean WHERE LAT IS NOT NULL AND LONG IS NOT NULL AND NOT (LAT = 0 AND LONG = 0) GROUP BY ALL
