WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1),
c AS (SELECT device_type, merchant_category, count(*) AS txns, sum(is_fraud) AS frauds FROM t GROUP BY 1, 2),
g AS (SELECT d.device_type, m.merchant_category FROM (SELECT DISTINCT device_type FROM c) d,
                                                    (SELECT DISTINCT merchant_category FROM c) m),
f AS (SELECT g.device_type, g.merchant_category, coalesce(c.txns, 0) AS txns, coalesce(c.frauds, 0) AS frauds
      FROM g LEFT JOIN c ON g.device_type IS NOT DISTINCT FROM c.device_type AND g.merchant_category = c.merchant_category)
SELECT device_type, merchant_category, txns::BIGINT AS txns, txns / sum(txns) OVER (PARTITION BY device_type) AS row_share,
       frauds::BIGINT AS frauds FROM f
