WITH deliveries AS (
    SELECT INCIDENT_NUMBER, OFFENSE_CODE, DATE, extract_date - DATE AS delay,
           row_number() OVER (PARTITION BY INCIDENT_NUMBER, OFFENSE_CODE ORDER BY EXTRACT_TS, DATE) AS delivery
    FROM raw_dated
    WHERE INCIDENT_NUMBER IS NOT NULL AND INCIDENT_NUMBER <> 'TESTTEST2' AND DATE IS NOT NULL
      AND extract_date <= DATE '2024-12-31'
),
offenses AS (
    SELECT * FROM deliveries WHERE delivery = 1
),
days AS (
    SELECT CAST(age AS INTEGER) AS age, DATE '2024-12-31' - CAST(age AS INTEGER) AS DATE FROM range(30) AS ages(age)
),
rates AS (
    SELECT d.DATE, d.age,
           (SELECT count(*) FROM offenses o WHERE o.DATE = d.DATE) AS known,
           (SELECT avg(CASE WHEN o.delay <= d.age THEN 1.0 ELSE 0.0 END) FROM offenses o WHERE year(o.DATE) = 2022) AS completeness
    FROM days d
)
SELECT DATE, age, known, completeness, CASE WHEN completeness > 0 THEN known / completeness END AS estimate
FROM rates
