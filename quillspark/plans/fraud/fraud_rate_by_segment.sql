WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1)
SELECT strftime(txn_ts, '%Y-%m') AS txn_month, merchant_category, device_type, count(*)::BIGINT AS txns,
       sum(is_fraud)::BIGINT AS frauds, sum(is_fraud) / count(*) AS fraud_rate,
       coalesce(sum(amount_usd) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amount
FROM t GROUP BY 1, 2, 3
