-- Level numbers of the text features in byte order, with student counts.
WITH v AS (
  SELECT 'hlang' AS "column", hlang AS value FROM student_features
  UNION ALL SELECT 'bplace', bplace FROM student_features
  UNION ALL SELECT 'mod_sch', mod_sch FROM student_features
  UNION ALL SELECT 'final_sch', final_sch FROM student_features
), c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) AS INTEGER) AS level,
  CAST(n AS BIGINT) AS n_students
FROM c
