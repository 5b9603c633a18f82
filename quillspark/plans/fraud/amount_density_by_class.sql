WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM card_txns) WHERE rn = 1),
x AS (SELECT is_fraud, ln(1 + amount_usd) AS x FROM t),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT i AS grid_index, lo + i * (hi - lo) / 49 AS gx FROM b, range(0, 50) r(i)),
h AS (SELECT is_fraud, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM x GROUP BY 1)
SELECT x.is_fraud, g.grid_index::BIGINT AS grid_index, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - x.x) / h.h, 2))) / (any_value(h.n) * any_value(h.h) * sqrt(2 * pi())) AS density
FROM x JOIN h USING (is_fraud), g GROUP BY 1, 2, 3
