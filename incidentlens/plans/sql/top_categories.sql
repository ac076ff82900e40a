SELECT OFFENSE_CODE_GROUP, n, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT OFFENSE_CODE_GROUP, n, rank() OVER (ORDER BY n DESC) AS rnk
    FROM (SELECT OFFENSE_CODE_GROUP, count(*) AS n FROM incident_view
          WHERE OFFENSE_CODE_GROUP IS NOT NULL GROUP BY OFFENSE_CODE_GROUP)
) WHERE rnk <= 5
