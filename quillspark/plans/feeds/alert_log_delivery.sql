WITH cal AS (SELECT (DATE '2024-01-01' + INTERVAL (i) DAY)::DATE AS day FROM range(0, 180) r(i)),
per AS (SELECT scored_on AS day, count(*) AS row_count, avg(predicted_churn_prob) AS mean_churn_prob,
               avg(tenure_months) AS mean_tenure_months, avg(monthly_usage_score) AS mean_usage_score,
               avg(support_tickets_30d) AS mean_support_tickets,
               avg((support_tickets_30d IS NULL)::DOUBLE) AS tickets_null_rate FROM scoring_log GROUP BY 1),
d AS (SELECT cal.day, coalesce(per.row_count, 0)::DOUBLE AS row_count, mean_churn_prob, mean_tenure_months,
             mean_usage_score, mean_support_tickets, tickets_null_rate FROM cal LEFT JOIN per USING (day)),
series AS (SELECT day, 'row_count' AS metric, row_count AS value FROM d
           UNION ALL SELECT day, 'mean_churn_prob', mean_churn_prob FROM d
           UNION ALL SELECT day, 'mean_tenure_months', mean_tenure_months FROM d
           UNION ALL SELECT day, 'mean_usage_score', mean_usage_score FROM d
           UNION ALL SELECT day, 'mean_support_tickets', mean_support_tickets FROM d
           UNION ALL SELECT day, 'tickets_null_rate', tickets_null_rate FROM d),
z AS (SELECT day, metric, value, avg(value) OVER w14 AS m14, stddev_samp(value) OVER w14 AS s14, count(value) OVER w14 AS n14,
             avg(value) OVER w7 AS m7, count(value) OVER w7 AS n7, avg(value) OVER wb AS mb, count(value) OVER wb AS nb
      FROM series
      WINDOW w14 AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
             w7 AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             wb AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 36 PRECEDING AND 7 PRECEDING)),
flags AS (
    SELECT day, metric, 'threshold' AS detector, coalesce(value > 0.10, false) AS flagged FROM z WHERE metric = 'tickets_null_rate'
    UNION ALL SELECT day, metric, 'zscore', coalesce(value IS NOT NULL AND n14 >= 7 AND s14 > 0 AND abs(value - m14) / s14 > 3, false) FROM z
    UNION ALL SELECT day, metric, 'trend_break', coalesce(value IS NOT NULL AND n7 = 7 AND nb = 30 AND
                         CASE WHEN mb = 0 THEN m7 <> 0 ELSE abs(m7 - mb) / abs(mb) > 0.15 END, false) FROM z
    UNION ALL SELECT day, metric, 'data_gap', value IS NULL FROM z),
pd AS (SELECT metric, day, bool_or(flagged) AS a, list_sort(list(detector) FILTER (WHERE flagged)) AS dets FROM flags GROUP BY 1, 2),
ev AS (SELECT metric, day, dets, a, lag(a) OVER (PARTITION BY metric ORDER BY day) AS pa FROM pd),
events AS (SELECT metric, day, coalesce(dets, []) AS detectors FROM ev WHERE a AND coalesce(NOT pa, true))
SELECT metric, day, detectors FROM events
