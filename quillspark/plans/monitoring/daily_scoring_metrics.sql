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
           UNION ALL SELECT day, 'tickets_null_rate', tickets_null_rate FROM d)
SELECT day, metric, value FROM series
