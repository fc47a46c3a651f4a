-- Schools with more than 30 cohort students: size, share, graduates and rates.
SELECT mod_sch, CAST(count(*) AS BIGINT) AS tot_hmls,
  CAST(count(*) FILTER (WHERE final_status = 2) AS BIGINT) AS tot_grad,
  max(sch_pop) AS sch_pop, max(sch_grad) AS sch_grad,
  CASE WHEN max(sch_pop) <> 0 THEN count(*) / max(sch_pop) END AS hmls_per,
  count(*) FILTER (WHERE final_status = 2) / count(*) AS hmls_grad_per
FROM student_school WHERE sch_pop IS NOT NULL
GROUP BY mod_sch HAVING count(*) > 30
