-- Distinct college matches.
SELECT DISTINCT * FROM college_records
