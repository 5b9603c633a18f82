WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
t AS (SELECT quantile_cont(s, 0.25) AS threshold FROM a WHERE y = 1),
c AS (SELECT t.threshold, count(*) FILTER (WHERE a.y = 1 AND a.s > t.threshold) AS tp,
             count(*) FILTER (WHERE a.s > t.threshold) AS pp, count(*) FILTER (WHERE a.y = 1) AS p FROM a, t GROUP BY 1)
SELECT threshold, coalesce(CASE WHEN pp > 0 THEN tp / pp END, 0.0) AS precision,
       coalesce(CASE WHEN p > 0 THEN tp / p END, 0.0) AS recall FROM c
