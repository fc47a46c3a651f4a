-- Eligible students and graduates per early-grade school and cohort.
SELECT mod_sch, frsh, CAST(count(*) AS BIGINT) AS students,
  CAST(count(*) FILTER (WHERE graduate = 1) AS BIGINT) AS graduates,
  count(*) FILTER (WHERE graduate = 1) / count(*) AS grad_rate
FROM student_features GROUP BY mod_sch, frsh
