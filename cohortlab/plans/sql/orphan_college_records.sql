-- Students with college records who never appear in the student extracts.
SELECT ranycsid, CAST(count(*) AS BIGINT) AS college_rows, min(year) AS first_year, max(year) AS last_year
FROM (SELECT DISTINCT * FROM college_records)
WHERE ranycsid NOT IN (SELECT ranycsid FROM student_years)
GROUP BY ranycsid
