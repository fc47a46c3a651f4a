-- Z-scores of four school measures over student rows (sample deviation).
SELECT ranycsid,
  CASE WHEN stddev_samp(sch_pop) OVER () > 0 THEN (sch_pop - avg(sch_pop) OVER ()) / stddev_samp(sch_pop) OVER () END AS z_sch_pop,
  CASE WHEN stddev_samp(sch_ela) OVER () > 0 THEN (sch_ela - avg(sch_ela) OVER ()) / stddev_samp(sch_ela) OVER () END AS z_sch_ela,
  CASE WHEN stddev_samp(sch_mth) OVER () > 0 THEN (sch_mth - avg(sch_mth) OVER ()) / stddev_samp(sch_mth) OVER () END AS z_sch_mth,
  CASE WHEN stddev_samp(sch_princ_yrs) OVER () > 0 THEN (sch_princ_yrs - avg(sch_princ_yrs) OVER ()) / stddev_samp(sch_princ_yrs) OVER () END AS z_sch_princ_yrs
FROM student_school
