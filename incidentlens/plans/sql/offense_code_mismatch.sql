SELECT r.OFFENSE_CODE AS report_code, c.OFFENSE_CODE AS lookup_code, r.OFFENSE_DESCRIPTION, count(*) AS n
FROM raw_valid r JOIN (SELECT OFFENSE_CODE, nullif(trim(OFFENSE_DESCRIPTION), '') AS d FROM offense_codes) c
  ON r.OFFENSE_DESCRIPTION IS NOT DISTINCT FROM c.d
WHERE r.OFFENSE_CODE IS NULL OR r.OFFENSE_CODE <> c.OFFENSE_CODE
GROUP BY ALL
