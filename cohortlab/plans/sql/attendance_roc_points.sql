-- ROC points of attendance (1 - av_per_miss) as a graduation score, test cohort.
WITH t AS (SELECT 1 - av_per_miss AS score, graduate FROM lasso_frame WHERE split = 'test'),
c AS (SELECT score, count(*) FILTER (WHERE graduate = 1) AS pos, count(*) FILTER (WHERE graduate <> 1) AS neg
      FROM t GROUP BY score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM c)
SELECT score, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN p > 0 THEN tp / p END AS tpr, CASE WHEN n > 0 THEN fp / n END AS fpr
FROM cum, tot
