WITH matches AS (
    SELECT c.code_description, count(*) AS rows
    FROM codes c LEFT JOIN classes k ON c.OFFENSE_CODE_GROUP IS NOT DISTINCT FROM k.class_group
    GROUP BY 1
),
unmatched AS (
    SELECT greatest(1, count(*)) AS rows FROM classes WHERE class_group IS NULL
),
tracts_at AS (
    SELECT px, py, count(*) AS k FROM point_tracts GROUP BY 1, 2
),
fate AS (
    SELECT CAST(date_trunc('month', timezone('UTC', r.EXTRACT_TS)) AS DATE) AS extract_month,
           r.INCIDENT_NUMBER IS NOT NULL AND r.INCIDENT_NUMBER <> 'TESTTEST2' AS valid,
           coalesce(m.rows, u.rows) AS w, r.Lat IS NULL OR r.Long IS NULL AS pointless, coalesce(t.k, 0) AS k
    FROM raw_trimmed r
    CROSS JOIN unmatched u
    LEFT JOIN matches m ON r.OFFENSE_DESCRIPTION IS NOT DISTINCT FROM m.code_description
    LEFT JOIN tracts_at t ON r.Long = t.px AND r.Lat = t.py
)
SELECT extract_month, count(*) AS raw_rows,
       count(*) FILTER (valid IS NOT TRUE) AS no_id,
       CAST(coalesce(sum(w - 1) FILTER (valid), 0) AS BIGINT) AS lookup_extra,
       CAST(coalesce(sum(w) FILTER (valid AND pointless), 0) AS BIGINT) AS no_point,
       CAST(coalesce(sum(w) FILTER (valid AND NOT pointless AND k = 0), 0) AS BIGINT) AS outside,
       CAST(coalesce(sum(w * (k - 1)) FILTER (valid AND k > 0), 0) AS BIGINT) AS boundary_extra,
       CAST(coalesce(sum(w * k) FILTER (valid), 0) AS BIGINT) AS incident_rows
FROM fate GROUP BY 1
