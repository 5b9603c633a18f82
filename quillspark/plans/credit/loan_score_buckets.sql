WITH s AS (SELECT credit_bureau_score AS x, delinquent_30dpd AS y FROM loans WHERE credit_bureau_score IS NOT NULL),
q AS (SELECT list_sort(list_distinct([quantile_cont(x, 0.0), quantile_cont(x, 0.2), quantile_cont(x, 0.4),
                                      quantile_cont(x, 0.6), quantile_cont(x, 0.8), quantile_cont(x, 1.0)])) AS e FROM s),
qb AS (SELECT s.y, len(list_filter(e[2:len(e) - 1], lambda v: v < s.x)) AS b FROM s, q
       WHERE s.x >= e[1] AND s.x <= e[len(e)])
SELECT 'band' AS scheme, bucket, count(*)::BIGINT AS loans, avg(y) AS delinquency_rate FROM (
    SELECT y, CASE WHEN x > 300 AND x <= 580 THEN 'poor' WHEN x > 580 AND x <= 670 THEN 'fair'
                   WHEN x > 670 AND x <= 740 THEN 'good' WHEN x > 740 AND x <= 850 THEN 'excellent' END AS bucket
    FROM s) WHERE bucket IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quintile', 'q' || (b + 1)::VARCHAR, count(*)::BIGINT, avg(y) FROM qb GROUP BY b
