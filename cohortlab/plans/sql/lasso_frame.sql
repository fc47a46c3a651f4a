-- Complete-case student model frame, binary language and birthplace, train/test rows.
SELECT * EXCLUDE (frsh) FROM (
  SELECT ranycsid,
    CASE WHEN frsh IN (2013, 2014) THEN 'train' WHEN frsh = 2015 THEN 'test' ELSE 'none' END AS split,
    graduate, frsh, av_per_miss, mn_num_sus, num_schools,
    CAST(CASE WHEN hlang = 'NO' THEN 0 ELSE 1 END AS INTEGER) AS hlang,
    CAST(CASE WHEN bplace <= '88' THEN 0 ELSE 1 END AS INTEGER) AS bplace,
    gen, eth, any_pov, any_shlt, any_iep, any_ell, any_mvd, age_diff, any_repeats
  FROM student_features)
WHERE split IN ('train', 'test') AND graduate IS NOT NULL AND frsh IS NOT NULL
  AND av_per_miss IS NOT NULL AND mn_num_sus IS NOT NULL AND num_schools IS NOT NULL
  AND gen IS NOT NULL AND eth IS NOT NULL AND any_pov IS NOT NULL AND any_shlt IS NOT NULL
  AND any_iep IS NOT NULL AND any_ell IS NOT NULL AND any_mvd IS NOT NULL
  AND age_diff IS NOT NULL AND any_repeats IS NOT NULL
