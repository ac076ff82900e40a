WITH home AS (
    SELECT DISTINCT code_description FROM codes WHERE OFFENSE_CODE_GROUP = 'Burglary - Home'
),
newest AS (
    SELECT INCIDENT_NUMBER, DATE, radians(Lat) AS lat, radians(Long) AS long
    FROM raw_dated JOIN home ON OFFENSE_DESCRIPTION = code_description
    WHERE INCIDENT_NUMBER <> 'TESTTEST2' AND DATE IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = 0 AND Long = 0)
    QUALIFY row_number() OVER (PARTITION BY INCIDENT_NUMBER ORDER BY EXTRACT_TS DESC, DATE, raw_dated.Lat, raw_dated.Long) = 1
),
pairs AS (
    SELECT abs(a.DATE - b.DATE) // 7 AS weeks_apart,
           2 * 6371000 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.long - b.long) / 2) ^ 2)) <= 400 AS near
    FROM newest a JOIN newest b ON a.INCIDENT_NUMBER < b.INCIDENT_NUMBER
    WHERE abs(a.DATE - b.DATE) < 56
)
SELECT CAST(weeks_apart AS INTEGER) AS weeks_apart, count(*) AS pairs, count(*) FILTER (near) AS near_pairs,
       count(*) FILTER (near) / count(*) AS near_share
FROM pairs GROUP BY 1
