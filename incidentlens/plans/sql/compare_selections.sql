WITH chosen AS (
    SELECT 'harbour' AS selection, * FROM incidents
    WHERE UCR IN ('Part One', 'Part Two') AND Name IN ('Marrow Bay', 'Saltmarsh', 'Tanner''s Wharf')
      AND DATE BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
    UNION ALL
    SELECT 'corner', * FROM incidents
    WHERE UCR = 'Part Two' AND Name IN ('Saint-Rémy Corner', 'Marrow Bay')
      AND DATE BETWEEN DATE '2019-01-01' AND DATE '2022-06-30'
    UNION ALL
    SELECT 'calls', * FROM incidents
    WHERE UCR IN ('Part Three', 'Other') AND Name IS NOT NULL AND DATE BETWEEN DATE '2020-03-15' AND DATE '2020-06-14'
)
SELECT selection, OFFENSE_CODE_GROUP, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY selection) AS share
FROM chosen GROUP BY 1, 2
