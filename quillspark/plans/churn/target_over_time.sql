SELECT 'all' AS month, count(*)::BIGINT AS subscribers, avg(churned_next_30d) AS churn_rate FROM subscribers
UNION ALL
SELECT strftime(decision_date, '%Y-%m'), count(*)::BIGINT, avg(churned_next_30d) FROM subscribers GROUP BY 1
