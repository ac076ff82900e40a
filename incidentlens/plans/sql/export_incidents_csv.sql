SELECT X, Y, strftime(DATE, '%Y-%m-%d') AS d1, YEAR, MONTH, YEAR_MONTH, WEEK, DAY, DAY_OF_WEEK, TIME_HOUR, TIME_MIN, TIME,
       UCR, SHOOTING, CODE, OFFENSE_DESCRIPTION, OFFENSE_CODE_GROUP, CRIME_CLASS, DISTRICT, STREET, FID, GEOID10, Name
FROM incidents
