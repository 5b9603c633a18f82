WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1),
s AS (SELECT customer_id, greatest(sum(amount_usd), 0.0) AS spend FROM t GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS rk, count(*) OVER () AS n FROM s),
k AS (SELECT any_value(n) AS n, greatest(1, ceil(round(0.1 * any_value(n), 9)))::BIGINT AS k FROM r)
SELECT k.n::BIGINT AS n, k.k, sum(spend) AS total_spend, coalesce(sum(spend) FILTER (WHERE rk <= k.k), 0.0) AS top_spend,
       CASE WHEN sum(spend) = 0 THEN 0.0 ELSE coalesce(sum(spend) FILTER (WHERE rk <= k.k), 0.0) / sum(spend) END AS top_share
FROM r, k GROUP BY k.n, k.k
