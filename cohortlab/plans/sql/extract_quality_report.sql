-- Dirty-row counts per extract year, over rows as sent.
WITH known AS (SELECT DISTINCT upper(trim(dbn)) AS dbn FROM schools),
firsts AS (SELECT ranycsid, year, min(file_year) AS first_file FROM student_years GROUP BY ALL),
flags AS (
  SELECT s.*, f.first_file,
    coalesce(NOT regexp_full_match(
      CASE WHEN regexp_full_match(trim(s.doeglvoct), '[0-9]') THEN '0' || trim(s.doeglvoct)
           ELSE trim(s.doeglvoct) END, '[0-9]{2}'), true) AS bad_grade,
    b.birth_year IS NULL AS bad_dob,
    (s.dbnoct IS NOT NULL AND upper(trim(s.dbnoct)) NOT IN (SELECT dbn FROM known))
      OR (s.dbnjun IS NOT NULL AND upper(trim(s.dbnjun)) NOT IN (SELECT dbn FROM known)) AS unknown_school
  FROM student_years s JOIN firsts f USING (ranycsid, year)
  LEFT JOIN birth_year_from_dob b ON s.dob = b.dob
), distincts AS (
  SELECT file_year, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM student_years) GROUP BY file_year
), corrected AS (
  SELECT file_year, count(*) AS corrected_pairs FROM (
    SELECT DISTINCT ranycsid, year, file_year, first_file FROM flags WHERE file_year > first_file)
  GROUP BY file_year
)
SELECT f.file_year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - max(d.n_distinct) AS BIGINT) AS exact_repeats,
  CAST(count(*) FILTER (WHERE f.file_year > f.year) AS BIGINT) AS late_rows,
  CAST(coalesce(max(c.corrected_pairs), 0) AS BIGINT) AS corrected_pairs,
  CAST(count(*) FILTER (WHERE bad_grade) AS BIGINT) AS bad_grade_rows,
  CAST(count(*) FILTER (WHERE bad_dob) AS BIGINT) AS bad_dob_rows,
  CAST(count(*) FILTER (WHERE unknown_school) AS BIGINT) AS unknown_school_rows
FROM flags f JOIN distincts d USING (file_year) LEFT JOIN corrected c USING (file_year)
GROUP BY f.file_year
