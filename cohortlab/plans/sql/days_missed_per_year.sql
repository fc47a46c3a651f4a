-- Days missed, capped share of the school year and mid-year move per clean row.
SELECT ranycsid, year, abstot + sustotdays AS missed,
  CASE WHEN round_even((abstot + sustotdays) / 182.0, 2) > 1 THEN 1.0
       ELSE round_even((abstot + sustotdays) / 182.0, 2) END AS per_missed,
  CAST(CASE WHEN dbnoct <> dbnjun THEN 1 WHEN dbnoct = dbnjun THEN 0 END AS INTEGER) AS mvd_mid
FROM clean_student_years
