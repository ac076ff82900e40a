SELECT DISTINCT INCIDENT_NUMBER, OFFENSE_CODE, OFFENSE_DESCRIPTION, DISTRICT, REPORTING_AREA, SHOOTING,
       OCCURRED_ON_DATE, DAY_OF_WEEK, STREET, Lat, Long, EXTRACT_TS
FROM incident_reports
