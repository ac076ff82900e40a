SELECT OFFENSE_CODE_GROUP, DAY_OF_WEEK,
       count(*) FILTER (MONTH = 'Jan') AS Jan,
       count(*) FILTER (MONTH = 'Feb') AS Feb,
       count(*) FILTER (MONTH = 'Mar') AS Mar,
       count(*) FILTER (MONTH = 'Apr') AS Apr,
       count(*) FILTER (MONTH = 'May') AS May,
       count(*) FILTER (MONTH = 'Jun') AS Jun,
       count(*) FILTER (MONTH = 'Jul') AS Jul,
       count(*) FILTER (MONTH = 'Aug') AS Aug,
       count(*) FILTER (MONTH = 'Sep') AS Sep,
       count(*) FILTER (MONTH = 'Oct') AS Oct,
       count(*) FILTER (MONTH = 'Nov') AS Nov,
       count(*) FILTER (MONTH = 'Dec') AS Dec
FROM incident_view WHERE OFFENSE_CODE_GROUP IS NOT NULL
GROUP BY 1, 2
