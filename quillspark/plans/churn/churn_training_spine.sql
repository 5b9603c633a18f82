SELECT customer_id, decision_date AS decision_time, churned_next_30d::BIGINT AS target_churn, plan_tier, region FROM subscribers
