-- School-enriched rows paired with each college record, filtered as the study does.
WITH paired AS (
  SELECT s.*, CASE WHEN c.nscstrspr > 1 THEN 1 WHEN c.nscstrspr <= 1 THEN 0 END AS college
  FROM student_school s LEFT JOIN clean_college_records c ON s.ranycsid = c.ranycsid
)
SELECT * REPLACE (CAST(coalesce(college, 0) AS INTEGER) AS college)
FROM paired
WHERE (college IS NULL OR (college = 1 AND comp_grades <> 2))
  AND ranycsid NOT IN (SELECT ranycsid FROM excluded_students WHERE ranycsid IS NOT NULL)
