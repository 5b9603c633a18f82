WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
             count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn, count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn FROM a)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0.0) AS precision,
       coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0.0) AS recall,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy, (tn + fp) / (tp + fp + tn + fn) AS always_negative_accuracy
FROM c
