-- Students with a known share of the year missed per June school and year,
-- those missing a tenth or more of the 182-day year, and their rate.
WITH rows AS (
  SELECT dbnjun AS school, year,
    CASE WHEN round_even((abstot + sustotdays) / 182.0, 2) > 1 THEN 1.0
         ELSE round_even((abstot + sustotdays) / 182.0, 2) END AS per_missed,
    abstot + sustotdays AS missed
  FROM clean_student_years
)
SELECT school, year, count(*) AS students,
  CAST(count(*) FILTER (WHERE missed * 10 >= 182) AS BIGINT) AS chronic,
  CAST(count(*) FILTER (WHERE missed * 10 >= 182) AS DOUBLE) / count(*) AS chronic_rate
FROM rows WHERE per_missed IS NOT NULL
GROUP BY school, year
