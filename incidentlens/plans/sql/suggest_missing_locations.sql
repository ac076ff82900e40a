WITH placed AS (
    SELECT *, lower(regexp_replace(STREET, ' +', ' ', 'g')) AS street_key,
           lower(regexp_replace(REPORTING_AREA, ' +', ' ', 'g')) AS area_key,
           Lat IS NULL OR Long IS NULL OR (Lat = 0 AND Long = 0) AS missing
    FROM raw_valid
),
votes AS (
    SELECT street_key, area_key, t.GEOID10, count(DISTINCT INCIDENT_NUMBER) AS n
    FROM placed p
    JOIN point_tracts pt ON p.Long = pt.px AND p.Lat = pt.py
    JOIN tracts t ON t.FID = pt.FID
    WHERE NOT missing AND street_key IS NOT NULL AND area_key IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY street_key, area_key ORDER BY n DESC, GEOID10) AS place,
           n / sum(n) OVER (PARTITION BY street_key, area_key) AS share
    FROM votes
)
SELECT p.INCIDENT_NUMBER, p.OFFENSE_CODE, p.STREET, p.REPORTING_AREA, r.GEOID10, coalesce(r.n, 0) AS votes, r.share
FROM placed p
LEFT JOIN ranked r ON r.place = 1 AND p.street_key = r.street_key AND p.area_key = r.area_key
WHERE missing
