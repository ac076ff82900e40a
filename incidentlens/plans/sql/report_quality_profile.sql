WITH r AS (
    SELECT *, nullif(string_split(OCCURRED_ON_DATE, ' ')[2], '') AS tm FROM raw_dated
),
flags AS (
    SELECT
        INCIDENT_NUMBER IS NULL AS no_id,
        coalesce(INCIDENT_NUMBER = 'TESTTEST2', false) AS test_row,
        DATE IS NULL AS bad_date,
        TRY_CAST(regexp_extract(tm, '^([0-9]+):([0-9]+)$', 1) AS INTEGER) IS NULL
          OR TRY_CAST(regexp_extract(tm, '^([0-9]+):([0-9]+)$', 1) AS INTEGER) > 23
          OR coalesce(TRY_CAST(regexp_extract(tm, '^([0-9]+):([0-9]+)$', 2) AS INTEGER) > 59, false) AS bad_time,
        NOT coalesce(DAY_OF_WEEK IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), false) AS bad_weekday,
        coalesce(DAY_OF_WEEK IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
                 AND DATE IS NOT NULL AND DAY_OF_WEEK <> dayname(DATE), false) AS weekday_mismatch,
        Lat IS NULL OR Long IS NULL OR (Lat = 0 AND Long = 0) AS no_location,
        NOT EXISTS (SELECT 1 FROM codes c WHERE c.code_description IS NOT DISTINCT FROM r.OFFENSE_DESCRIPTION) AS unknown_offense
    FROM r
),
total AS (SELECT count(*) AS t FROM flags),
counts AS (
    UNPIVOT (SELECT sum(no_id::INT)::BIGINT AS no_id, sum(test_row::INT)::BIGINT AS test_row,
                    sum(bad_date::INT)::BIGINT AS bad_date, sum(bad_time::INT)::BIGINT AS bad_time,
                    sum(bad_weekday::INT)::BIGINT AS bad_weekday, sum(weekday_mismatch::INT)::BIGINT AS weekday_mismatch,
                    sum(no_location::INT)::BIGINT AS no_location, sum(unknown_offense::INT)::BIGINT AS unknown_offense
             FROM flags)
    ON COLUMNS(*) INTO NAME reason VALUE n
)
SELECT reason, n, n / t AS share FROM counts, total WHERE n > 0
