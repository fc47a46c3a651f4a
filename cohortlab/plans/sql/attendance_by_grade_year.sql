-- Mean absences and share of the year missed per school year and grade.
SELECT c.year, c.doeglvoct, CAST(count(*) AS BIGINT) AS rows, avg(c.abstot) AS mean_abstot,
  avg(d.per_missed) AS mean_per_missed
FROM clean_student_years c JOIN days_missed_per_year d USING (ranycsid, year)
WHERE c.doeglvoct IN ('09', '10', '11', '12')
GROUP BY c.year, c.doeglvoct
