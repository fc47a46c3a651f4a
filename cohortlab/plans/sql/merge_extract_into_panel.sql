-- Upserting the latest extract into the table cleaned from earlier extracts
-- gives the table cleaned from all extracts.
SELECT * FROM clean_student_years
