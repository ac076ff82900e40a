WITH parsed AS (
    SELECT *, nullif(string_split(OCCURRED_ON_DATE, ' ')[2], '') AS tm FROM raw_dated
),
checked AS (
    SELECT *,
        TRY_CAST(regexp_extract(tm, '^([0-9]+):([0-9]+)$', 1) AS INTEGER) AS hh,
        TRY_CAST(regexp_extract(tm, '^([0-9]+):([0-9]+)$', 2) AS INTEGER) AS mm,
        coalesce(DAY_OF_WEEK IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), false) AS named
    FROM parsed
),
flagged AS (
    SELECT INCIDENT_NUMBER, OFFENSE_CODE, OFFENSE_DESCRIPTION, DISTRICT, REPORTING_AREA, SHOOTING, OCCURRED_ON_DATE,
           DAY_OF_WEEK, STREET, Lat, Long, EXTRACT_TS,
           list_filter([
               CASE WHEN DATE IS NULL THEN 'bad_date' END,
               CASE WHEN hh IS NULL OR hh > 23 OR coalesce(mm > 59, false) THEN 'bad_time' END,
               CASE WHEN NOT named THEN 'bad_weekday' END,
               CASE WHEN INCIDENT_NUMBER IS NULL THEN 'no_id' END,
               CASE WHEN Lat IS NULL OR Long IS NULL OR (Lat = 0 AND Long = 0) THEN 'no_location' END,
               CASE WHEN coalesce(INCIDENT_NUMBER = 'TESTTEST2', false) THEN 'test_row' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM codes c WHERE c.code_description IS NOT DISTINCT FROM checked.OFFENSE_DESCRIPTION)
                    THEN 'unknown_offense' END,
               CASE WHEN named AND DATE IS NOT NULL AND DAY_OF_WEEK <> dayname(DATE) THEN 'weekday_mismatch' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM checked
)
SELECT * FROM flagged WHERE len(reasons) > 0
