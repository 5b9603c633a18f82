WITH p AS (SELECT DISTINCT p.*, (s.customer_id IS NOT NULL) AS known
           FROM purchases p LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) s USING (customer_id)),
r AS (SELECT order_id, ingested_at, list_sort(list_distinct(list_filter([
        CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
        CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
        CASE WHEN order_ts IS NULL THEN 'not_null:order_ts' END,
        CASE WHEN order_value_usd IS NULL THEN 'not_null:order_value_usd' END,
        CASE WHEN status IS NULL THEN 'not_null:status' END,
        CASE WHEN ingested_at IS NULL THEN 'not_null:ingested_at' END,
        CASE WHEN order_value_usd <= 0 THEN 'positive:order_value_usd' END,
        CASE WHEN fee_revenue_usd < 0 THEN 'non_negative:fee_revenue_usd' END,
        CASE WHEN status NOT IN ('completed', 'refunded', 'cancelled') THEN 'allowed_values:status' END,
        CASE WHEN ingested_at < order_ts THEN 'not_before:ingested_at' END,
        CASE WHEN customer_id IS NOT NULL AND NOT known THEN 'known_customer:customer_id' END], lambda x: x IS NOT NULL))) AS reasons
      FROM p)
SELECT order_id, ingested_at, reasons FROM r WHERE len(reasons) > 0
