-- Complete-case student-and-school frame with four measures scaled over all student rows.
WITH scaled AS (
  SELECT s.* REPLACE (
    (sch_pop - avg(sch_pop) OVER ()) / nullif(stddev_samp(sch_pop) OVER (), 0) AS sch_pop,
    (sch_ela - avg(sch_ela) OVER ()) / nullif(stddev_samp(sch_ela) OVER (), 0) AS sch_ela,
    (sch_mth - avg(sch_mth) OVER ()) / nullif(stddev_samp(sch_mth) OVER (), 0) AS sch_mth,
    (sch_princ_yrs - avg(sch_princ_yrs) OVER ()) / nullif(stddev_samp(sch_princ_yrs) OVER (), 0) AS sch_princ_yrs)
  FROM student_school s
), coded AS (
  SELECT * REPLACE (
    CAST(CASE WHEN hlang = 'NO' THEN 0 ELSE 1 END AS INTEGER) AS hlang,
    CAST(CASE WHEN bplace <= '88' THEN 0 ELSE 1 END AS INTEGER) AS bplace),
    CASE WHEN frsh IN (2013, 2014) THEN 'train' WHEN frsh = 2015 THEN 'test' ELSE 'none' END AS split
  FROM scaled
)
SELECT ranycsid, split, graduate, av_per_miss, mn_num_sus, num_schools, hlang, gen, eth,
  any_pov, any_shlt, any_iep, any_ell, any_mvd, age_diff, any_repeats, mod_sch,
  sch_pop, sch_ela, sch_mth, sch_princ_yrs, sch_rig_instr, sch_coll_teach, sch_support_env,
  sch_eff_lead, sch_fam_inv, sch_trust, sch_teach_3plus, sch_st_att, sch_abs_18plus,
  sch_tch_att, sch_coll_3sem, sch_grad, sch_ell, sch_iep, sch_contained, sch_eni,
  sch_tmp_hous, sch_hra, sch_eth_aapi, sch_eth_bl, sch_eth_his, sch_eth_wh
FROM coded
WHERE split IN ('train', 'test') AND COLUMNS(* EXCLUDE (sch_name, final_sch, final_status, year, grade, mn_days_miss, comp_grades, split)) IS NOT NULL
