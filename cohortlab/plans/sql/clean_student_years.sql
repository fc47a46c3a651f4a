-- One clean row per (ranycsid, year): normalised codes, exact repeats once,
-- the latest extract of each pair, students with a conflicting pair left out.
WITH normalized AS (
  SELECT ranycsid, year,
    CASE WHEN regexp_full_match(nullif(upper(trim(doeglvoct)), ''), '[0-9]')
         THEN '0' || nullif(upper(trim(doeglvoct)), '')
         ELSE nullif(upper(trim(doeglvoct)), '') END AS doeglvoct,
    nullif(upper(trim(dbnoct)), '') AS dbnoct, nullif(upper(trim(dbnjun)), '') AS dbnjun,
    agddcatoct, agddcatjun, abstot, sustot, sustotdays, anypov, sthflg, shlflg,
    iepspdbio, lepbio, gencat, ethcat,
    nullif(upper(trim(hlang)), '') AS hlang, nullif(upper(trim(bplace)), '') AS bplace,
    dob, elassc, mthssc, file_year
  FROM student_years
), dedup AS (SELECT DISTINCT * FROM normalized),
newest AS (
  SELECT * FROM dedup QUALIFY file_year = max(file_year) OVER (PARTITION BY ranycsid, year)
), latest AS (
  SELECT *, count(*) OVER (PARTITION BY ranycsid, year) AS n_pair FROM newest
), flagged AS (
  SELECT *, max(n_pair) OVER (PARTITION BY ranycsid) AS worst FROM latest
)
SELECT ranycsid, year, doeglvoct, dbnoct, dbnjun, agddcatoct, agddcatjun, abstot, sustot,
       sustotdays, anypov, sthflg, shlflg, iepspdbio, lepbio, gencat, ethcat, hlang, bplace,
       dob, elassc, mthssc, file_year
FROM flagged WHERE worst = 1
