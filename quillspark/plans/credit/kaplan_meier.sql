WITH per AS (SELECT city_tier, time_to_30dpd_days AS t, count(*) AS n_t, sum(event_observed) AS d_t
             FROM loans GROUP BY 1, 2),
r AS (SELECT *, sum(n_t) OVER (PARTITION BY city_tier ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM per),
e AS (SELECT *, CASE WHEN d_t < at_risk THEN ln(1 - d_t / at_risk) ELSE 0 END AS lf,
             CASE WHEN d_t >= at_risk THEN 1 ELSE 0 END AS z FROM r WHERE d_t > 0),
c AS (SELECT city_tier, t, at_risk::BIGINT AS at_risk, d_t::BIGINT AS events,
             CASE WHEN sum(z) OVER w > 0 THEN 0.0 ELSE exp(sum(lf) OVER w) END AS survival
      FROM e WINDOW w AS (PARTITION BY city_tier ORDER BY t ROWS UNBOUNDED PRECEDING))
SELECT c.*, m.median_days FROM c LEFT JOIN
    (SELECT city_tier, min(t) AS median_days FROM c WHERE survival <= 0.5 + 1e-12 GROUP BY 1) m USING (city_tier)
