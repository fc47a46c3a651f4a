-- High-school rows of grade-9 entrants within the horizon with a known final status.
WITH hs AS (
  SELECT * EXCLUDE (doeglvoct, elassc, mthssc), CAST(doeglvoct AS INTEGER) AS grade
  FROM clean_student_years WHERE doeglvoct IN ('09', '10', '11', '12')
), horizon AS (SELECT * FROM hs WHERE year + 12 - grade <= 2019),
entry AS (
  SELECT * FROM horizon QUALIFY min(grade) OVER (PARTITION BY ranycsid) = 9
), st AS (
  SELECT *,
    CAST(count(DISTINCT grade) OVER (PARTITION BY ranycsid) AS BIGINT) AS comp_grades,
    first_value(dbnjun) OVER (PARTITION BY ranycsid ORDER BY year DESC) AS final_sch,
    first_value(agddcatjun) OVER (PARTITION BY ranycsid ORDER BY year DESC) AS final_status
  FROM entry
)
SELECT ranycsid, year, dbnoct, dbnjun, agddcatoct, agddcatjun, abstot, sustot, sustotdays,
  anypov, sthflg, shlflg, iepspdbio, lepbio, gencat, ethcat, hlang, bplace, dob, file_year,
  grade, comp_grades, final_sch, final_status,
  CAST(CASE WHEN final_status = 2 THEN 1 ELSE 0 END AS INTEGER) AS graduate
FROM st WHERE final_status IS NOT NULL AND final_status <> 4
