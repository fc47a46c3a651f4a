-- Grade 9-10 panel with row measures and entry-age gap; rows with unknown or large gaps go.
WITH early AS (
  SELECT e.*, b.birth_year AS birth_yr,
    CAST(CASE WHEN gencat = 2 THEN 0 WHEN gencat IS NOT NULL THEN 1 END AS INTEGER) AS gen,
    coalesce(shlflg, 0) AS shlt,
    abstot + sustotdays AS missed,
    CASE WHEN round_even((abstot + sustotdays) / 182.0, 2) > 1 THEN 1.0
         ELSE round_even((abstot + sustotdays) / 182.0, 2) END AS per_missed,
    CAST(CASE WHEN dbnoct <> dbnjun THEN 1 WHEN dbnoct = dbnjun THEN 0 END AS INTEGER) AS mvd_mid,
    min(year) OVER (PARTITION BY e.ranycsid) AS frsh
  FROM eligible_student_years e LEFT JOIN birth_year_from_dob b ON e.dob = b.dob
  WHERE grade IN (9, 10)
), aged AS (SELECT *, CAST(frsh - birth_yr - 14 AS INTEGER) AS age_diff FROM early)
SELECT ranycsid, year, grade, frsh, birth_yr, age_diff, gen, ethcat, hlang, bplace, shlt,
  anypov, iepspdbio, lepbio, sustot, missed, per_missed, mvd_mid, dbnoct, dbnjun,
  comp_grades, final_sch, final_status, graduate
FROM aged WHERE age_diff IS NOT NULL AND age_diff < 7
