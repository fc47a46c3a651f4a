-- Feature rows with the profile of their early-grade school.
SELECT f.*, p.* EXCLUDE (dbn)
FROM student_features f LEFT JOIN school_profiles p ON f.mod_sch = p.dbn
