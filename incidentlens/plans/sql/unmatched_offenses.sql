SELECT r.OFFENSE_DESCRIPTION, count(*) AS n FROM raw_valid r
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.code_description IS NOT DISTINCT FROM r.OFFENSE_DESCRIPTION)
GROUP BY r.OFFENSE_DESCRIPTION
