-- Students of each entry year by their last year in high school and final status.
WITH hs AS (
  SELECT * FROM clean_student_years WHERE doeglvoct IN ('09', '10', '11', '12')
), students AS (
  SELECT ranycsid, min(year) AS entry_year, max(year) AS last_year, arg_max_null(agddcatjun, year) AS status
  FROM hs GROUP BY ranycsid HAVING min(doeglvoct) = '09'
), per_year AS (
  SELECT entry_year, last_year - entry_year + 1 AS nth_year, count(*) AS students,
    count(*) FILTER (WHERE status = 2) AS graduated, count(*) FILTER (WHERE status = 4) AS moved,
    count(*) FILTER (WHERE status = 1) AS enrolled,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN (1, 2, 4)) AS other,
    count(*) FILTER (WHERE status <> 4) AS rated
  FROM students GROUP BY ALL
)
SELECT entry_year, nth_year, students, graduated, moved, enrolled, other,
  CAST(sum(graduated) OVER (PARTITION BY entry_year ORDER BY nth_year) AS DOUBLE)
    / nullif(sum(rated) OVER (PARTITION BY entry_year), 0) AS cum_grad_rate
FROM per_year
