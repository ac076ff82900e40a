SELECT CAST(year(DATE) AS INTEGER) AS YEAR, count(*) AS rows, avg(extract_date - DATE) AS mean_delay,
       CAST(max(extract_date - DATE) AS INTEGER) AS max_delay,
       avg(CASE WHEN extract_date - DATE > 30 THEN 1.0 ELSE 0.0 END) AS late_share
FROM raw_dated WHERE INCIDENT_NUMBER IS NOT NULL AND INCIDENT_NUMBER <> 'TESTTEST2' AND DATE IS NOT NULL
GROUP BY 1
