WITH p AS (SELECT p.*, (s.customer_id IS NOT NULL) AS known
           FROM purchases p LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) s USING (customer_id))
SELECT rule, "column", failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 'not_null' AS rule, 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS failing_rows FROM p
    UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM p
    UNION ALL SELECT 'not_null', 'order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM p
    UNION ALL SELECT 'not_null', 'order_value_usd', count(*) FILTER (WHERE order_value_usd IS NULL) FROM p
    UNION ALL SELECT 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM p
    UNION ALL SELECT 'not_null', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM p
    UNION ALL SELECT 'positive', 'order_value_usd', count(*) FILTER (WHERE order_value_usd <= 0) FROM p
    UNION ALL SELECT 'non_negative', 'fee_revenue_usd', count(*) FILTER (WHERE fee_revenue_usd < 0) FROM p
    UNION ALL SELECT 'allowed_values', 'status',
              count(*) FILTER (WHERE status NOT IN ('completed', 'refunded', 'cancelled')) FROM p
    UNION ALL SELECT 'not_before', 'ingested_at', count(*) FILTER (WHERE ingested_at < order_ts) FROM p
    UNION ALL SELECT 'known_customer', 'customer_id',
              count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT known) FROM p)
