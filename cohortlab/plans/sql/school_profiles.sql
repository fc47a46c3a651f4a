-- Typed school table; text measures parsed only when they are plain decimals.
SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(sch_princ_yrs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_princ_yrs) AS DOUBLE) END AS sch_princ_yrs,
  CASE WHEN regexp_full_match(trim(sch_rig_instr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_rig_instr) AS DOUBLE) END AS sch_rig_instr,
  CASE WHEN regexp_full_match(trim(sch_coll_teach), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_coll_teach) AS DOUBLE) END AS sch_coll_teach,
  CASE WHEN regexp_full_match(trim(sch_support_env), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_support_env) AS DOUBLE) END AS sch_support_env,
  CASE WHEN regexp_full_match(trim(sch_eff_lead), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_eff_lead) AS DOUBLE) END AS sch_eff_lead,
  CASE WHEN regexp_full_match(trim(sch_fam_inv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_fam_inv) AS DOUBLE) END AS sch_fam_inv,
  CASE WHEN regexp_full_match(trim(sch_trust), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_trust) AS DOUBLE) END AS sch_trust,
  CASE WHEN regexp_full_match(trim(sch_teach_3plus), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_teach_3plus) AS DOUBLE) END AS sch_teach_3plus,
  CASE WHEN regexp_full_match(trim(sch_st_att), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_st_att) AS DOUBLE) END AS sch_st_att,
  CASE WHEN regexp_full_match(trim(sch_abs_18plus), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_abs_18plus) AS DOUBLE) END AS sch_abs_18plus,
  CASE WHEN regexp_full_match(trim(sch_tch_att), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_tch_att) AS DOUBLE) END AS sch_tch_att,
  CASE WHEN regexp_full_match(trim(sch_coll_3sem), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_coll_3sem) AS DOUBLE) END AS sch_coll_3sem,
  CASE WHEN regexp_full_match(trim(sch_grad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sch_grad) AS DOUBLE) END AS sch_grad)
FROM schools
