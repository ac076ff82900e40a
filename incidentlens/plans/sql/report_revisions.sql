WITH revised AS (
    SELECT INCIDENT_NUMBER, OFFENSE_CODE, count(DISTINCT EXTRACT_TS) AS versions, [
        CASE WHEN count(DISTINCT DAY_OF_WEEK) + max(CASE WHEN DAY_OF_WEEK IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DAY_OF_WEEK' END,
        CASE WHEN count(DISTINCT DISTRICT) + max(CASE WHEN DISTRICT IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DISTRICT' END,
        CASE WHEN count(DISTINCT EXTRACT_TS) + max(CASE WHEN EXTRACT_TS IS NULL THEN 1 ELSE 0 END) > 1 THEN 'EXTRACT_TS' END,
        CASE WHEN count(DISTINCT Lat) + max(CASE WHEN Lat IS NULL THEN 1 ELSE 0 END) > 1 THEN 'Lat' END,
        CASE WHEN count(DISTINCT Long) + max(CASE WHEN Long IS NULL THEN 1 ELSE 0 END) > 1 THEN 'Long' END,
        CASE WHEN count(DISTINCT OCCURRED_ON_DATE) + max(CASE WHEN OCCURRED_ON_DATE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'OCCURRED_ON_DATE' END,
        CASE WHEN count(DISTINCT OFFENSE_DESCRIPTION) + max(CASE WHEN OFFENSE_DESCRIPTION IS NULL THEN 1 ELSE 0 END) > 1 THEN 'OFFENSE_DESCRIPTION' END,
        CASE WHEN count(DISTINCT REPORTING_AREA) + max(CASE WHEN REPORTING_AREA IS NULL THEN 1 ELSE 0 END) > 1 THEN 'REPORTING_AREA' END,
        CASE WHEN count(DISTINCT SHOOTING) + max(CASE WHEN SHOOTING IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SHOOTING' END,
        CASE WHEN count(DISTINCT STREET) + max(CASE WHEN STREET IS NULL THEN 1 ELSE 0 END) > 1 THEN 'STREET' END
    ] AS flags
    FROM raw_valid GROUP BY INCIDENT_NUMBER, OFFENSE_CODE
)
SELECT INCIDENT_NUMBER, OFFENSE_CODE, CAST(versions AS INTEGER) AS versions,
       list_filter(flags, lambda x: x IS NOT NULL) AS changed_columns
FROM revised WHERE versions >= 2
