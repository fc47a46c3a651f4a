-- Training cohorts, test cohort or neither.
SELECT ranycsid, frsh,
  CASE WHEN frsh IN (2013, 2014) THEN 'train' WHEN frsh = 2015 THEN 'test' ELSE 'none' END AS split,
  graduate
FROM student_features
