WITH sure AS (
    SELECT code_description, min(OFFENSE_CODE_GROUP) AS g FROM codes
    WHERE code_description IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL GROUP BY 1 HAVING count(DISTINCT OFFENSE_CODE_GROUP) = 1
),
held AS (
    SELECT DISTINCT INCIDENT_NUMBER, g FROM raw_valid JOIN sure ON OFFENSE_DESCRIPTION = code_description
),
single AS (SELECT g, count(*) AS k FROM held GROUP BY 1)
SELECT a.g AS group_a, b.g AS group_b, count(*) AS incidents, any_value(sa.k) AS incidents_a, any_value(sb.k) AS incidents_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT INCIDENT_NUMBER) FROM held) / (CAST(any_value(sa.k) AS DOUBLE) * any_value(sb.k)) AS lift
FROM held a JOIN held b ON a.INCIDENT_NUMBER = b.INCIDENT_NUMBER AND a.g < b.g
JOIN single sa ON sa.g = a.g JOIN single sb ON sb.g = b.g
GROUP BY 1, 2
