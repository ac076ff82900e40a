WITH description_counts AS (
    SELECT OFFENSE_DESCRIPTION AS d, count(*) AS k FROM raw_valid GROUP BY 1
),
repeated_descriptions AS (
    SELECT code_description AS d, count(*) AS lookup_rows FROM codes GROUP BY 1 HAVING count(*) >= 2
),
repeated_groups AS (
    SELECT class_group AS g, count(*) AS lookup_rows FROM classes GROUP BY 1 HAVING count(*) >= 2
),
group_matches AS (
    SELECT c.OFFENSE_CODE_GROUP AS g, sum(dc.k) AS k
    FROM description_counts dc JOIN codes c ON c.code_description IS NOT DISTINCT FROM dc.d
    GROUP BY 1
)
SELECT 'offense_codes' AS lookup, rd.d AS key_value, rd.lookup_rows, CAST(coalesce(dc.k, 0) AS BIGINT) AS report_rows
FROM repeated_descriptions rd LEFT JOIN description_counts dc ON dc.d IS NOT DISTINCT FROM rd.d
UNION ALL
SELECT 'crime_classes', rg.g, rg.lookup_rows, CAST(coalesce(gm.k, 0) AS BIGINT)
FROM repeated_groups rg LEFT JOIN group_matches gm ON gm.g IS NOT DISTINCT FROM rg.g
