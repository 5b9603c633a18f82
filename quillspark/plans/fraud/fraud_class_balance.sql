WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1),
d AS (SELECT txn_ts::DATE AS day, count(*) AS txns, sum(is_fraud) AS frauds FROM t GROUP BY 1
      UNION ALL SELECT NULL, count(*), sum(is_fraud) FROM t)
SELECT day, txns::BIGINT AS txns, frauds::BIGINT AS frauds, frauds / txns AS fraud_share,
       CASE WHEN frauds > 0 THEN (txns - frauds) / frauds END AS imbalance_ratio FROM d
