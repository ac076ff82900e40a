-- Cleaned reports and incidents, stated directly over the five tables.
-- Used as the common table expressions of the dashboard reference queries.
raw_trimmed AS (
    SELECT
        nullif(trim(INCIDENT_NUMBER), '') AS INCIDENT_NUMBER,
        OFFENSE_CODE,
        nullif(trim(OFFENSE_DESCRIPTION), '') AS OFFENSE_DESCRIPTION,
        nullif(trim(DISTRICT), '') AS DISTRICT,
        nullif(trim(REPORTING_AREA), '') AS REPORTING_AREA,
        nullif(trim(SHOOTING), '') AS SHOOTING,
        nullif(trim(OCCURRED_ON_DATE), '') AS OCCURRED_ON_DATE,
        nullif(trim(DAY_OF_WEEK), '') AS DAY_OF_WEEK,
        nullif(trim(STREET), '') AS STREET,
        Lat,
        Long,
        EXTRACT_TS
    FROM incident_reports
),
raw_valid AS (
    SELECT * FROM raw_trimmed WHERE INCIDENT_NUMBER IS NOT NULL AND INCIDENT_NUMBER <> 'TESTTEST2'
),
raw_dated AS (
    SELECT *,
        CASE WHEN regexp_matches(string_split(OCCURRED_ON_DATE, ' ')[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(string_split(OCCURRED_ON_DATE, ' ')[1], '%d/%m/%Y') AS DATE) END AS DATE,
        CAST(timezone('UTC', EXTRACT_TS) AS DATE) AS extract_date
    FROM raw_trimmed
),
reports_trimmed AS (
    SELECT
        nullif(trim(INCIDENT_NUMBER), '') AS INCIDENT_NUMBER,
        OFFENSE_CODE,
        nullif(trim(OFFENSE_DESCRIPTION), '') AS OFFENSE_DESCRIPTION,
        nullif(trim(DISTRICT), '') AS DISTRICT,
        nullif(trim(SHOOTING), '') AS SHOOTING,
        nullif(trim(OCCURRED_ON_DATE), '') AS OCCURRED_ON_DATE,
        nullif(trim(DAY_OF_WEEK), '') AS DAY_OF_WEEK,
        nullif(trim(STREET), '') AS STREET,
        Lat,
        Long
    FROM incident_reports
),
reports_split AS (
    SELECT *,
        string_split(OCCURRED_ON_DATE, ' ')[1] AS date_text,
        nullif(string_split(OCCURRED_ON_DATE, ' ')[2], '') AS TIME
    FROM reports_trimmed
    WHERE INCIDENT_NUMBER IS NOT NULL AND INCIDENT_NUMBER <> 'TESTTEST2'
),
reports_dated AS (
    SELECT *,
        CASE WHEN regexp_matches(date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS DATE
    FROM reports_split
),
codes AS (
    SELECT nullif(trim(OFFENSE_DESCRIPTION), '') AS code_description,
           nullif(trim(OFFENSE_CODE_GROUP), '') AS OFFENSE_CODE_GROUP,
           nullif(trim(UCR_PART), '') AS UCR_PART
    FROM offense_codes
),
classes AS (
    SELECT nullif(trim(OFFENSE_CODE_GROUP), '') AS class_group,
           nullif(trim(CRIME_CLASS), '') AS CRIME_CLASS
    FROM crime_classes
),
clean AS (
    SELECT
        r.DATE,
        CAST(year(r.DATE) AS INTEGER) AS YEAR,
        strftime(r.DATE, '%b') AS MONTH,
        strftime(r.DATE, '%b %Y') AS YEAR_MONTH,
        CAST((dayofyear(r.DATE) - 1) // 7 + 1 AS INTEGER) AS WEEK,
        CAST(day(r.DATE) AS INTEGER) AS DAY,
        CASE WHEN r.DAY_OF_WEEK IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
             THEN r.DAY_OF_WEEK END AS DAY_OF_WEEK,
        TRY_CAST(regexp_extract(r.TIME, '^([0-9]+):([0-9]+)$', 1) AS INTEGER) AS TIME_HOUR,
        TRY_CAST(regexp_extract(r.TIME, '^([0-9]+):([0-9]+)$', 2) AS INTEGER) AS TIME_MIN,
        r.TIME,
        CASE WHEN c.UCR_PART IN ('Part One', 'Part Two', 'Part Three', 'Other') THEN c.UCR_PART END AS UCR,
        CASE WHEN r.SHOOTING = 'Y' THEN 'Shooting' ELSE 'No Shooting' END AS SHOOTING,
        CAST(r.OFFENSE_CODE AS VARCHAR) AS OFFENSE_CODE,
        r.OFFENSE_DESCRIPTION,
        c.OFFENSE_CODE_GROUP,
        CASE WHEN k.CRIME_CLASS IN ('Crimes Against Person', 'Crimes Against Property', 'Crimes Against Society',
                                    'Not a crime', 'Others') THEN k.CRIME_CLASS END AS CRIME_CLASS,
        r.DISTRICT,
        r.STREET,
        r.Lat AS LAT,
        r.Long AS LONG
    FROM reports_dated r
    LEFT JOIN codes c ON r.OFFENSE_DESCRIPTION IS NOT DISTINCT FROM c.code_description
    LEFT JOIN classes k ON c.OFFENSE_CODE_GROUP IS NOT DISTINCT FROM k.class_group
),
tract_polygons AS (
    SELECT FID, GEOID10, Name, unnest(geometry) AS polygon FROM tracts
),
tract_rings AS (
    SELECT FID, GEOID10, Name, unnest(polygon) AS ring FROM tract_polygons
),
tract_edges AS (
    SELECT FID, ring[i].x AS a_x, ring[i].y AS a_y, ring[i + 1].x AS b_x, ring[i + 1].y AS b_y
    FROM tract_rings, range(1, len(ring)) AS steps(i)
),
tract_boxes AS (
    SELECT FID, min(least(a_x, b_x)) AS x0, max(greatest(a_x, b_x)) AS x1,
           min(least(a_y, b_y)) AS y0, max(greatest(a_y, b_y)) AS y1
    FROM tract_edges GROUP BY FID
),
report_points AS (
    SELECT DISTINCT Long AS px, Lat AS py FROM incident_reports WHERE Lat IS NOT NULL AND Long IS NOT NULL
),
point_tracts AS (
    SELECT p.px, p.py, e.FID
    FROM report_points p
    JOIN tract_boxes b ON p.px BETWEEN b.x0 AND b.x1 AND p.py BETWEEN b.y0 AND b.y1
    JOIN tract_edges e ON e.FID = b.FID
    GROUP BY p.px, p.py, e.FID
    HAVING bool_or((b_x - a_x) * (py - a_y) - (b_y - a_y) * (px - a_x) = 0
                   AND px BETWEEN least(a_x, b_x) AND greatest(a_x, b_x)
                   AND py BETWEEN least(a_y, b_y) AND greatest(a_y, b_y))
        OR sum(CASE WHEN (a_y > py) <> (b_y > py)
                     AND (((b_x - a_x) * (py - a_y) - (b_y - a_y) * (px - a_x)) > 0) = (b_y > a_y)
                    THEN 1 ELSE 0 END) % 2 = 1
),
incidents AS (
    SELECT c.LONG AS X, c.LAT AS Y, c.DATE, c.YEAR, c.MONTH, c.YEAR_MONTH, c.WEEK, c.DAY, c.DAY_OF_WEEK,
           c.TIME_HOUR, c.TIME_MIN, c.TIME, c.UCR, c.SHOOTING, c.OFFENSE_CODE AS CODE, c.OFFENSE_DESCRIPTION,
           c.OFFENSE_CODE_GROUP, c.CRIME_CLASS, c.DISTRICT, c.STREET, t.FID, t.GEOID10, t.Name
    FROM clean c
    JOIN point_tracts pt ON c.LONG = pt.px AND c.LAT = pt.py
    JOIN tracts t ON t.FID = pt.FID
),
incident_view AS (
    SELECT * FROM incidents
    WHERE UCR IN ('Part One') AND Name IS NOT NULL AND DATE >= DATE '2015-01-01'
),
offense_view AS (
    SELECT * FROM incident_view WHERE OFFENSE_CODE_GROUP IN ('Assault - Serious')
)
