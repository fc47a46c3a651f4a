-- High-school students per school year and grade, and those who were in the
-- same grade the year before.
WITH hs AS (
  SELECT ranycsid, year, CAST(doeglvoct AS INTEGER) AS grade
  FROM clean_student_years WHERE doeglvoct IN ('09', '10', '11', '12')
), flagged AS (
  SELECT year, grade,
    coalesce(lag(year) OVER (PARTITION BY ranycsid ORDER BY year) = year - 1
             AND lag(grade) OVER (PARTITION BY ranycsid ORDER BY year) = grade, false) AS held
  FROM hs
)
SELECT year, grade, count(*) AS students,
  CAST(count(*) FILTER (WHERE held) AS BIGINT) AS retained,
  CAST(count(*) FILTER (WHERE held) AS DOUBLE) / count(*) AS retention_rate
FROM flagged GROUP BY year, grade
