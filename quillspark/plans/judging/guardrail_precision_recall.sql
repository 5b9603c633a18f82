WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
c AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM a GROUP BY s),
cum AS (SELECT s, pos, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp, sum(pos) OVER () AS P FROM c),
pr AS (SELECT s, pos, P, tp / (tp + fp) AS precision, tp / P AS recall FROM cum)
SELECT s AS score_cut, precision, recall,
       CASE WHEN P > 0 THEN sum(pos * precision) OVER () / P END AS average_precision FROM pr
