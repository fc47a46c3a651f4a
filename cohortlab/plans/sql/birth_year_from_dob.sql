-- Birth year of each distinct birth-date text; NULL unless a valid M/D/Y date.
WITH t AS (SELECT DISTINCT dob FROM student_years WHERE dob IS NOT NULL),
p AS (
  SELECT dob, regexp_full_match(trim(dob), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})') AS ok,
    TRY_CAST(regexp_extract(trim(dob), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 1) AS INTEGER) AS m,
    TRY_CAST(regexp_extract(trim(dob), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 2) AS INTEGER) AS d,
    regexp_extract(trim(dob), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 3) AS yt
  FROM t
), y AS (
  SELECT *, CASE WHEN length(yt) = 4 THEN TRY_CAST(yt AS INTEGER)
                 WHEN TRY_CAST(yt AS INTEGER) <= 68 THEN TRY_CAST(yt AS INTEGER) + 2000
                 ELSE TRY_CAST(yt AS INTEGER) + 1900 END AS yr
  FROM p
)
SELECT dob, CAST(CASE WHEN ok AND m BETWEEN 1 AND 12 AND d >= 1 AND d <=
  CASE WHEN m IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN m IN (4, 6, 9, 11) THEN 30
       WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 29 ELSE 28 END
  THEN yr END AS INTEGER) AS birth_year
FROM y
