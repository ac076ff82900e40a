WITH timed AS (
    SELECT GEOID10, DATE + to_hours(TIME_HOUR) + to_minutes(TIME_MIN) AS t
    FROM incidents
    WHERE DATE IS NOT NULL AND TIME_HOUR BETWEEN 0 AND 23 AND TIME_MIN BETWEEN 0 AND 59
),
distinct_times AS (
    SELECT GEOID10, t, count(*) AS w FROM timed GROUP BY ALL
),
flagged AS (
    SELECT *, CASE WHEN lag(t) OVER (PARTITION BY GEOID10 ORDER BY t) IS NULL
                     OR t - lag(t) OVER (PARTITION BY GEOID10 ORDER BY t) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM distinct_times
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY GEOID10 ORDER BY t ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
)
SELECT GEOID10, min(t) AS session_start, max(t) AS session_end, CAST(sum(w) AS BIGINT) AS n
FROM numbered GROUP BY GEOID10, session_no HAVING sum(w) >= 5
