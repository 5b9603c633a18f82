WITH l AS (SELECT city_tier, time_to_30dpd_days AS t, event_observed AS e, -credit_bureau_score AS r
           FROM loans WHERE credit_bureau_score IS NOT NULL),
p AS (SELECT a.city_tier, count(*) AS n, sum(CASE WHEN a.r > b.r THEN 1.0 WHEN a.r = b.r THEN 0.5 ELSE 0 END) AS c
      FROM l a JOIN l b ON a.city_tier IS NOT DISTINCT FROM b.city_tier AND a.e = 1 AND a.t < b.t GROUP BY 1),
g AS (SELECT city_tier, count(*) AS loans, sum(e)::BIGINT AS events FROM l GROUP BY 1)
SELECT g.city_tier, loans, events, coalesce(n, 0) AS comparable_pairs, c / n AS c_index
FROM g LEFT JOIN p ON g.city_tier IS NOT DISTINCT FROM p.city_tier
