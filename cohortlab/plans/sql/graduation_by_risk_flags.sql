-- Graduation counts and rate per combination of the four risk flags.
SELECT any_shlt, any_pov, any_iep, any_ell, CAST(count(*) AS BIGINT) AS students,
  CAST(count(*) FILTER (WHERE graduate = 1) AS BIGINT) AS graduates,
  count(*) FILTER (WHERE graduate = 1) / count(*) AS grad_rate
FROM student_features GROUP BY any_shlt, any_pov, any_iep, any_ell
