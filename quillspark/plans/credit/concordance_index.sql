WITH l AS (SELECT time_to_30dpd_days AS t, event_observed AS e, -credit_bureau_score AS r FROM loans
           WHERE credit_bureau_score IS NOT NULL),
p AS (SELECT count(*) AS comparable, count(*) FILTER (WHERE a.r > b.r) AS conc, count(*) FILTER (WHERE a.r = b.r) AS tied
      FROM l a JOIN l b ON a.e = 1 AND a.t < b.t)
SELECT comparable::BIGINT AS comparable_pairs, (conc + 0.5 * tied) / comparable AS c_index FROM p
