WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
t AS (SELECT k / 100 AS threshold FROM range(1, 100) g(k)),
c AS (SELECT t.threshold, count(a.s) FILTER (WHERE a.s >= t.threshold)::BIGINT AS routed,
             count(a.s) FILTER (WHERE a.s < t.threshold AND a.y = 1)::BIGINT AS missed,
             count(a.s) AS n FROM t, a GROUP BY 1),
k AS (SELECT threshold, routed, missed, (2 * routed + 15 * missed)::DOUBLE AS cost, routed / n AS routed_share FROM c)
SELECT *, threshold = (SELECT min(threshold) FROM k WHERE cost = (SELECT min(cost) FROM k)) AS is_best FROM k
