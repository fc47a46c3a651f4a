-- Record span of each student across all grades.
WITH codes AS (
  SELECT ranycsid, count(DISTINCT code) AS n_schools FROM (
    SELECT ranycsid, dbnoct AS code FROM clean_student_years
    UNION ALL SELECT ranycsid, dbnjun FROM clean_student_years) GROUP BY ranycsid
), spans AS (
  SELECT ranycsid, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
    count(DISTINCT doeglvoct) AS n_grades, arg_max_null(agddcatjun, year) AS last_status
  FROM clean_student_years GROUP BY ranycsid
)
SELECT s.ranycsid, s.first_year, s.last_year, CAST(s.n_years AS BIGINT) AS n_years,
  CAST(s.n_grades AS BIGINT) AS n_grades, CAST(c.n_schools AS BIGINT) AS n_schools,
  s.last_status, CAST(s.last_year - s.first_year + 1 - s.n_years AS INTEGER) AS gaps
FROM spans s JOIN codes c USING (ranycsid)
