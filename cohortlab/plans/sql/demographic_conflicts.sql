-- Students whose demographics disagree across their clean rows.
SELECT * FROM (
  SELECT ranycsid, CAST(count(DISTINCT gencat) AS BIGINT) AS n_gencat,
    CAST(count(DISTINCT ethcat) AS BIGINT) AS n_ethcat, CAST(count(DISTINCT dob) AS BIGINT) AS n_dob,
    CAST(count(DISTINCT hlang) AS BIGINT) AS n_hlang, CAST(count(DISTINCT bplace) AS BIGINT) AS n_bplace,
    CAST(count(*) AS BIGINT) AS years
  FROM clean_student_years GROUP BY ranycsid)
WHERE n_gencat > 1 OR n_ethcat > 1 OR n_dob > 1 OR n_hlang > 1 OR n_bplace > 1
