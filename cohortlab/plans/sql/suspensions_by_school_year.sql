-- Suspension counts and days per June school and year.
SELECT dbnjun, year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE sustot > 0) AS BIGINT) AS suspended,
  coalesce(sum(sustot), 0.0) AS total_sus, coalesce(sum(sustotdays), 0.0) AS total_days
FROM clean_student_years WHERE dbnjun IS NOT NULL GROUP BY dbnjun, year
