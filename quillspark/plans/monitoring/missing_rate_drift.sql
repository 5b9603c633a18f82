WITH l AS (SELECT scored_on < DATE '2024-03-01' AS ref, * FROM scoring_log),
r AS (
    SELECT 'scored_on' AS "column", round(avg((scored_on IS NULL)::DOUBLE) FILTER (WHERE ref), 4) AS a, round(avg((scored_on IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) AS b FROM l
    UNION ALL SELECT 'customer_id', round(avg((customer_id IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((customer_id IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'plan_tier', round(avg((plan_tier IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((plan_tier IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'tenure_months', round(avg((tenure_months IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((tenure_months IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'monthly_usage_score', round(avg((monthly_usage_score IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((monthly_usage_score IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'support_tickets_30d', round(avg((support_tickets_30d IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((support_tickets_30d IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'predicted_churn_prob', round(avg((predicted_churn_prob IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((predicted_churn_prob IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l)
SELECT "column", a AS reference_null_rate, b AS monitored_null_rate, b - a AS change FROM r
