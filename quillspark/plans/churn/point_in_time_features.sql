WITH e AS (SELECT DISTINCT * FROM usage_events),
c AS (SELECT e.* FROM e JOIN subscribers s USING (customer_id) WHERE e.event_date <= s.decision_date),
f AS (SELECT customer_id, avg(logins) AS lm, sum(logins) AS ls, sum(support_tickets_opened) AS ts,
             count(feature_usage_score) AS uc, avg(feature_usage_score) AS um FROM c GROUP BY 1),
m AS (SELECT s.customer_id, coalesce(lm, 0)::DOUBLE AS logins_mean, coalesce(ls, 0)::BIGINT AS logins_sum,
             coalesce(ts, 0)::BIGINT AS tickets_sum, coalesce(uc, 0)::BIGINT AS usage_score_count,
             coalesce(um, 0)::DOUBLE AS usage_score_mean, (s.plan_tier = 'basic')::BIGINT AS plan_basic,
             (s.plan_tier = 'plus')::BIGINT AS plan_plus, (s.plan_tier = 'pro')::BIGINT AS plan_pro,
             s.churned_next_30d::BIGINT AS target_churn
      FROM subscribers s LEFT JOIN f USING (customer_id))
SELECT * FROM m
