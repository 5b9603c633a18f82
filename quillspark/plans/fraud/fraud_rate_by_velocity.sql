WITH v AS (
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1),
e AS (SELECT txn_id, customer_id, epoch_us(txn_ts) AS ts, amount_usd FROM t)
SELECT a.txn_id, a.customer_id,
       count(b.txn_id) FILTER (WHERE b.ts > a.ts - 3600000000)::BIGINT AS txns_last_1h,
       count(b.txn_id)::BIGINT AS txns_last_24h,
       coalesce(sum(b.amount_usd), 0.0) AS amount_last_24h
FROM e a LEFT JOIN e b ON b.customer_id = a.customer_id AND b.ts > a.ts - 86400000000
     AND (b.ts < a.ts OR (b.ts = a.ts AND b.txn_id < a.txn_id))
GROUP BY 1, 2
),
t2 AS (SELECT DISTINCT ON (txn_id) txn_id, is_fraud FROM card_txns),
b AS (SELECT CASE WHEN txns_last_24h = 0 THEN '0' WHEN txns_last_24h = 1 THEN '1' WHEN txns_last_24h <= 4 THEN '2-4' ELSE '5+' END AS velocity_band, is_fraud FROM v JOIN t2 USING (txn_id))
SELECT velocity_band, count(*)::BIGINT AS txns, sum(is_fraud)::BIGINT AS frauds, sum(is_fraud) / count(*) AS fraud_rate FROM b GROUP BY 1
