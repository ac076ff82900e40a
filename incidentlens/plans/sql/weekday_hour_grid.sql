SELECT w.DAY_OF_WEEK, h.TIME_HOUR, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT DAY_OF_WEEK FROM offense_view) w
CROSS JOIN (SELECT DISTINCT TIME_HOUR FROM offense_view) h
LEFT JOIN (SELECT DAY_OF_WEEK, TIME_HOUR, count(*) AS n FROM offense_view GROUP BY ALL) c
  ON c.DAY_OF_WEEK IS NOT DISTINCT FROM w.DAY_OF_WEEK AND c.TIME_HOUR IS NOT DISTINCT FROM h.TIME_HOUR
