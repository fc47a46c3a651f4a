-- Moves between schools within a year and between consecutive years.
WITH within_moves AS (
  SELECT 'within' AS kind, dbnoct AS from_dbn, dbnjun AS to_dbn, ranycsid
  FROM clean_student_years WHERE dbnoct IS NOT NULL AND dbnjun IS NOT NULL AND dbnoct <> dbnjun
), between_moves AS (
  SELECT 'between' AS kind, a.dbnjun AS from_dbn, b.dbnoct AS to_dbn, a.ranycsid
  FROM clean_student_years a JOIN clean_student_years b
    ON a.ranycsid = b.ranycsid AND b.year = a.year + 1
  WHERE a.dbnjun IS NOT NULL AND b.dbnoct IS NOT NULL AND a.dbnjun <> b.dbnoct
)
SELECT kind, from_dbn, to_dbn, CAST(count(*) AS BIGINT) AS moves,
  CAST(count(DISTINCT ranycsid) AS BIGINT) AS students
FROM (SELECT * FROM within_moves UNION ALL SELECT * FROM between_moves)
GROUP BY kind, from_dbn, to_dbn
