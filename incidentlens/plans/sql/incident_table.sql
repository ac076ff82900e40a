SELECT DATE, DAY_OF_WEEK AS "DAY", TIME, Name AS NEIGHBOURHOOD, STREET,
       OFFENSE_CODE_GROUP AS "OFFENSE CODE GROUP", OFFENSE_DESCRIPTION AS "OFFENSE DESCRIPTION", UCR, SHOOTING
FROM incident_view
