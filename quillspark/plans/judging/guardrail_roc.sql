WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
c AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM a GROUP BY s),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c),
auc AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS auc FROM cum)
SELECT s AS score_cut, fp / N AS fpr, tp / P AS tpr, auc FROM cum, auc
UNION ALL SELECT 'inf'::DOUBLE, 0.0, 0.0, auc FROM auc
