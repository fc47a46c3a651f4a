-- College enrolment per cohort and graduation outcome, counted by student.
WITH s AS (
  SELECT ranycsid, frsh, graduate, max(CASE WHEN college = 1 THEN 1 ELSE 0 END) AS enrolled
  FROM student_college GROUP BY ranycsid, frsh, graduate
)
SELECT frsh, graduate, CAST(count(*) AS BIGINT) AS students, CAST(sum(enrolled) AS BIGINT) AS enrolled,
  sum(enrolled) / count(*) AS rate
FROM s GROUP BY frsh, graduate
