-- All-binary forest frame with both labels; repeated rows and NULLs kept.
SELECT ranycsid, CASE WHEN frsh < 2015 THEN 'train' ELSE 'test' END AS split,
  CAST(graduate AS INTEGER) AS graduate, CAST(college AS INTEGER) AS college,
  CAST(CASE WHEN mn_days_miss >= 10 THEN 1 WHEN mn_days_miss < 10 THEN 0 END AS INTEGER) AS days_miss,
  CAST(CASE WHEN mn_num_sus > 0 THEN 1 WHEN mn_num_sus <= 0 THEN 0 END AS INTEGER) AS num_sus,
  CAST(CASE WHEN num_schools > 1 THEN 1 WHEN num_schools <= 1 THEN 0 END AS INTEGER) AS num_sch,
  CAST(CASE WHEN hlang = 'NO' THEN 0 ELSE 1 END AS INTEGER) AS hlang,
  CAST(CASE WHEN bplace <= '88' THEN 0 ELSE 1 END AS INTEGER) AS bplace,
  CAST(gen AS INTEGER) AS gen,
  CAST(CASE WHEN eth IN (3, 4) THEN 1 WHEN eth IS NOT NULL THEN 0 END AS INTEGER) AS eth_bin,
  any_pov, any_shlt, any_iep, any_ell,
  CAST(CASE WHEN age_diff <> 0 THEN 1 WHEN age_diff = 0 THEN 0 END AS INTEGER) AS age_diff,
  any_repeats
FROM student_college WHERE frsh <= 2015
