WITH b AS (SELECT platform, avg(converted_post_14d) AS baseline_rate FROM experiment_users WHERE arm = 'control' GROUP BY 1),
g AS (SELECT platform, lift, baseline_rate,
             abs(2 * asin(sqrt(least(baseline_rate + lift, 1.0))) - 2 * asin(sqrt(baseline_rate))) AS cohens_h
      FROM b, (VALUES (0.005), (0.01), (0.02)) l(lift))
SELECT platform, lift::DOUBLE AS lift, baseline_rate, cohens_h,
       CASE WHEN cohens_h > 0 THEN ceil(2 * pow(2.8015852181129683 / cohens_h, 2)) END::BIGINT AS n_per_arm
FROM g
