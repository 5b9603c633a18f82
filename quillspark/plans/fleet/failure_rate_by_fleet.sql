WITH t AS (SELECT DISTINCT ON (truck_id, reading_date) * FROM telemetry)
SELECT site, truck_class, strftime(reading_date, '%Y-%m') AS month, count(*)::BIGINT AS readings,
       sum(failure_within_7d)::BIGINT AS failures, sum(failure_within_7d) / count(*) AS failure_rate,
       coalesce(sum(downtime_cost_usd) FILTER (WHERE failure_within_7d = 1), 0.0) AS downtime_cost_at_risk
FROM t GROUP BY 1, 2, 3
