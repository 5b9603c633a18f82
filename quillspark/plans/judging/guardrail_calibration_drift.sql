WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
m AS (SELECT strftime(r.rated_on, '%Y-%m') AS month, a.s, a.y FROM a JOIN judge_ratings r USING (reply_id)),
c AS (SELECT month, s, sum(y) AS pos, sum(1 - y) AS neg FROM m GROUP BY 1, 2),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY month ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(pos) OVER (PARTITION BY month) AS P, sum(neg) OVER (PARTITION BY month) AS N FROM c),
auc AS (SELECT month, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS auc
        FROM cum GROUP BY 1)
SELECT month, count(*)::BIGINT AS replies, avg(y) AS observed_rate, avg(s) AS predicted_rate, avg(y) - avg(s) AS gap,
       any_value(auc.auc) AS auc
FROM m JOIN auc USING (month) GROUP BY 1
