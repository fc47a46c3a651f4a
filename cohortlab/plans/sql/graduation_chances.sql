-- Chances of each outcome by year after entry; unfinished students only count as long as they are seen.
WITH hs AS (
  SELECT * FROM clean_student_years WHERE doeglvoct IN ('09', '10', '11', '12')
), students AS (
  SELECT max(year) - min(year) + 1 AS nth_year, arg_max_null(agddcatjun, year) AS status,
    CASE WHEN arg_min_null(shlflg, year) > 0 THEN 1 ELSE 0 END AS shelter
  FROM hs GROUP BY ranycsid HAVING min(doeglvoct) = '09'
), per_year AS (
  SELECT shelter, nth_year, count(*) AS students, count(*) FILTER (WHERE status = 2) AS graduated,
    count(*) FILTER (WHERE status = 4) AS moved, count(*) FILTER (WHERE status NOT IN (1, 2, 4)) AS gone
  FROM students GROUP BY ALL
), staying AS (
  SELECT a.shelter, a.nth_year, a.graduated, a.moved, a.gone, sum(b.students) AS at_risk
  FROM per_year a JOIN per_year b ON b.shelter = a.shelter AND b.nth_year >= a.nth_year GROUP BY ALL
), chances AS (
  SELECT a.shelter, a.nth_year, product(1 - (b.graduated + b.moved + b.gone) / b.at_risk) AS p_enrolled
  FROM staying a JOIN staying b ON b.shelter = a.shelter AND b.nth_year <= a.nth_year GROUP BY ALL
), shares AS (
  SELECT s.*, c.p_enrolled, coalesce(lag(c.p_enrolled) OVER (PARTITION BY s.shelter ORDER BY s.nth_year), 1) / at_risk AS share
  FROM staying s JOIN chances c USING (shelter, nth_year)
)
SELECT a.shelter, a.nth_year, CAST(any_value(a.at_risk) AS BIGINT) AS at_risk, any_value(a.graduated) AS graduated,
  any_value(a.moved) AS moved, any_value(a.gone) AS gone, sum(b.graduated * b.share) AS p_graduated,
  sum(b.moved * b.share) AS p_moved, sum(b.gone * b.share) AS p_gone, any_value(a.p_enrolled) AS p_enrolled
FROM shares a JOIN shares b ON b.shelter = a.shelter AND b.nth_year <= a.nth_year
GROUP BY a.shelter, a.nth_year
