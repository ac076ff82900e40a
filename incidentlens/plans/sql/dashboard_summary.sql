SELECT DATE, UCR, Name, m.measure AS measure, m.value AS value, count(*) AS n
FROM (
    SELECT DATE, UCR, Name, unnest([
        {'measure': 'TIME_HOUR', 'value': CAST(TIME_HOUR AS VARCHAR)}, {'measure': 'DAY_OF_WEEK', 'value': DAY_OF_WEEK},
        {'measure': 'OFFENSE_CODE_GROUP', 'value': OFFENSE_CODE_GROUP}, {'measure': 'CRIME_CLASS', 'value': CRIME_CLASS},
        {'measure': 'SHOOTING', 'value': SHOOTING}, {'measure': 'GEOID10', 'value': GEOID10}]) AS m
    FROM incidents WHERE DATE IS NOT NULL
)
GROUP BY ALL
