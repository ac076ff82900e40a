SELECT w.DAY_OF_WEEK, m.MONTH, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT DAY_OF_WEEK FROM offense_view) w
CROSS JOIN (SELECT DISTINCT MONTH FROM offense_view) m
LEFT JOIN (SELECT DAY_OF_WEEK, MONTH, count(*) AS n FROM offense_view GROUP BY ALL) c
  ON c.DAY_OF_WEEK IS NOT DISTINCT FROM w.DAY_OF_WEEK AND c.MONTH IS NOT DISTINCT FROM m.MONTH
