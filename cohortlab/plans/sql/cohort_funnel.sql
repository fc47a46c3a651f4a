-- Rows and students kept after each filter of the cohort build, per entry year.
WITH hs AS (
  SELECT ranycsid, year, CAST(doeglvoct AS INTEGER) AS grade, agddcatjun, dbnjun
  FROM clean_student_years WHERE doeglvoct IN ('09', '10', '11', '12')
), horizon AS (SELECT * FROM hs WHERE year + 12 - grade <= 2019),
entry AS (SELECT * FROM horizon QUALIFY min(grade) OVER (PARTITION BY ranycsid) = 9),
stages AS (
  SELECT 'clean' AS stage, 1 AS stage_order, ranycsid, year FROM clean_student_years
  UNION ALL SELECT 'high_school', 2, ranycsid, year FROM hs
  UNION ALL SELECT 'horizon', 3, ranycsid, year FROM horizon
  UNION ALL SELECT 'grade9_entry', 4, ranycsid, year FROM entry
  UNION ALL SELECT 'final_status', 5, ranycsid, year FROM eligible_student_years
  UNION ALL SELECT 'panel', 6, ranycsid, year FROM student_panel
  UNION ALL SELECT 'features', 7, ranycsid, year FROM student_features
), per_student AS (
  SELECT stage, stage_order, ranycsid, min(year) AS entry_year, count(*) AS n
  FROM stages GROUP BY ALL
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, entry_year,
  CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS students
FROM per_student GROUP BY stage, stage_order, entry_year
