-- Clean rows and students per school year and June status.
SELECT year, agddcatjun, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT ranycsid) AS BIGINT) AS students
FROM clean_student_years GROUP BY year, agddcatjun
