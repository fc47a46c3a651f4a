-- Early-grade rows per ethnic group and outcome, four named groups.
SELECT eth, eth_order, outcome, outcome_order, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE ethcat WHEN 5 THEN 'White' WHEN 2 THEN 'Asian or Pacific Islander'
                     WHEN 4 THEN 'Black' WHEN 3 THEN 'Hispanic' END AS eth,
    CAST(CASE ethcat WHEN 5 THEN 1 WHEN 2 THEN 2 WHEN 4 THEN 3 WHEN 3 THEN 4 END AS INTEGER) AS eth_order,
    CASE graduate WHEN 1 THEN 'Graduated' WHEN 0 THEN 'Didn''t Finish' END AS outcome,
    CAST(CASE graduate WHEN 1 THEN 1 WHEN 0 THEN 2 END AS INTEGER) AS outcome_order
  FROM student_panel WHERE ethcat IN (2, 3, 4, 5))
GROUP BY eth, eth_order, outcome, outcome_order
