-- College enrolment per early-grade school, counted by student.
WITH s AS (
  SELECT ranycsid, mod_sch, graduate, max(CASE WHEN college = 1 THEN 1 ELSE 0 END) AS enrolled
  FROM student_college GROUP BY ranycsid, mod_sch, graduate
)
SELECT mod_sch, CAST(count(*) AS BIGINT) AS students, CAST(sum(enrolled) AS BIGINT) AS enrolled,
  CAST(count(*) FILTER (WHERE graduate = 1) AS BIGINT) AS graduates, sum(enrolled) / count(*) AS rate
FROM s GROUP BY mod_sch
