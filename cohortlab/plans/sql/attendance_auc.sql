-- Exact AUC of attendance as a graduation score on the test cohort, ties half,
-- from the mid-ranks of the positive rows (Mann-Whitney form).
WITH t AS (SELECT 1 - av_per_miss AS score, graduate FROM lasso_frame WHERE split = 'test'),
r AS (
  SELECT graduate, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS midrank
  FROM t
), s AS (
  SELECT count(*) FILTER (WHERE graduate = 1) AS np, count(*) FILTER (WHERE graduate <> 1) AS nn,
    sum(midrank) FILTER (WHERE graduate = 1) AS rs
  FROM r
)
SELECT CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc,
  CAST(np AS BIGINT) AS n_pos, CAST(nn AS BIGINT) AS n_neg
FROM s
