-- School codes of clean rows that the school table lacks.
WITH codes AS (
  SELECT ranycsid, upper(trim(dbnoct)) AS dbn, 1 AS fall FROM clean_student_years WHERE dbnoct IS NOT NULL
  UNION ALL
  SELECT ranycsid, upper(trim(dbnjun)), 0 FROM clean_student_years WHERE dbnjun IS NOT NULL
)
SELECT dbn, CAST(count(*) FILTER (WHERE fall = 1) AS BIGINT) AS fall_rows,
  CAST(count(*) FILTER (WHERE fall = 0) AS BIGINT) AS spring_rows,
  CAST(count(DISTINCT ranycsid) AS BIGINT) AS students
FROM codes WHERE dbn NOT IN (SELECT upper(trim(dbn)) FROM schools)
GROUP BY dbn
