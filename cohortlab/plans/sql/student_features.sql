-- One feature row per panel student.
WITH early AS (
  SELECT e.*, CASE WHEN round_even((abstot + sustotdays) / 182.0, 2) > 1 THEN 1.0
         ELSE round_even((abstot + sustotdays) / 182.0, 2) END AS per_missed,
    abstot + sustotdays AS missed,
    CASE WHEN dbnoct <> dbnjun THEN 1 WHEN dbnoct = dbnjun THEN 0 END AS mvd_mid
  FROM eligible_student_years e WHERE grade IN (9, 10)
), summ AS (
  SELECT ranycsid,
    CASE WHEN count(mvd_mid) = count(*) THEN max(mvd_mid) END AS any_mvd,
    count(DISTINCT CASE WHEN dbnoct IS NOT NULL AND dbnjun IS NOT NULL THEN dbnoct || '|' || dbnjun END)
      + max(CASE WHEN dbnoct IS NULL OR dbnjun IS NULL THEN 1 ELSE 0 END) AS num_schools,
    avg(missed) AS mm, avg(sustot) AS ms,
    sum(CAST(round(per_missed * 100) AS BIGINT)) AS hs, count(per_missed) AS hn
  FROM early GROUP BY ranycsid
), kept AS (
  SELECT p.*, count(*) OVER (PARTITION BY ranycsid) AS n_rows,
    count(DISTINCT grade) OVER (PARTITION BY ranycsid) AS n_grades
  FROM student_panel p
), last AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY ranycsid ORDER BY year DESC) = 1)
SELECT l.ranycsid, l.year, l.grade, l.dbnjun AS mod_sch, l.final_sch,
  coalesce(l.hlang, 'CE') AS hlang, coalesce(l.bplace, 'ZZ') AS bplace, l.frsh, l.age_diff,
  l.gen, coalesce(l.ethcat, 6) AS eth, l.final_status, l.graduate,
  CAST(l.anypov > 0 AS INTEGER) AS any_pov, CAST(CASE WHEN l.shlt > 0 THEN 1 ELSE 0 END AS INTEGER) AS any_shlt,
  CAST(l.iepspdbio > 0 AS INTEGER) AS any_iep, CAST(l.lepbio > 0 AS INTEGER) AS any_ell,
  CAST(s.any_mvd AS INTEGER) AS any_mvd,
  CAST(CASE WHEN l.n_grades < l.n_rows THEN 1 ELSE 0 END AS INTEGER) AS any_repeats,
  l.comp_grades, CAST(s.num_schools AS BIGINT) AS num_schools,
  coalesce(round_even(s.mm, 0), 0.0) AS mn_days_miss,
  coalesce(CASE WHEN s.hn > 0 THEN
    (CASE WHEN 2 * (s.hs % s.hn) > s.hn THEN s.hs // s.hn + 1
          WHEN 2 * (s.hs % s.hn) < s.hn THEN s.hs // s.hn
          ELSE s.hs // s.hn + (s.hs // s.hn) % 2 END) / 100.0 END, 0.0) AS av_per_miss,
  coalesce(round_even(s.ms, 0), 0.0) AS mn_num_sus
FROM last l JOIN summ s USING (ranycsid)
