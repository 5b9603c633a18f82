WITH t AS (SELECT employment_type AS segment, delinquent_30dpd AS y, year(originated_at) AS p FROM loans
           WHERE year(originated_at) IN (2023, 2024)),
per AS (SELECT segment, count(*) FILTER (WHERE p = 2023) AS na, count(*) FILTER (WHERE p = 2024) AS nb,
               sum(y) FILTER (WHERE p = 2023) AS ya, sum(y) FILTER (WHERE p = 2024) AS yb FROM t GROUP BY 1),
seg AS (SELECT segment, na / sum(na) OVER () AS weight_a, nb / sum(nb) OVER () AS weight_b,
               coalesce(CASE WHEN na > 0 THEN ya / na END, 0.0) AS rate_a,
               coalesce(CASE WHEN nb > 0 THEN yb / nb END, 0.0) AS rate_b FROM per),
eff AS (SELECT *, (weight_b - weight_a) * (rate_a + rate_b) / 2 AS mix_effect,
               (rate_b - rate_a) * (weight_a + weight_b) / 2 AS rate_effect FROM seg)
SELECT segment, weight_a, weight_b, rate_a, rate_b, mix_effect, rate_effect, mix_effect + rate_effect AS total_effect FROM eff
UNION ALL
SELECT 'TOTAL', sum(weight_a), sum(weight_b), sum(weight_a * rate_a), sum(weight_b * rate_b), sum(mix_effect),
       sum(rate_effect), sum(mix_effect + rate_effect) FROM eff
