WITH d AS (SELECT rated_on, count(*) AS n, count(*) FILTER (WHERE judge_label >= 4) AS successes
           FROM judge_ratings GROUP BY 1),
p AS (SELECT sum(successes) / sum(n) AS p FROM d WHERE rated_on < DATE '2024-03-01'),
c AS (SELECT d.rated_on, d.successes / d.n < greatest(0.0, p.p - 3 * sqrt(p.p * (1 - p.p) / d.n)) AS flagged,
             row_number() OVER (ORDER BY d.rated_on) AS i FROM d, p),
f AS (SELECT rated_on, i - row_number() OVER (ORDER BY rated_on) AS isl FROM c WHERE flagged),
r AS (SELECT min(rated_on) AS onset_day, count(*)::BIGINT AS run_length FROM f GROUP BY isl HAVING count(*) >= 3)
SELECT onset_day, run_length FROM (
    SELECT onset_day, run_length FROM r UNION ALL SELECT NULL::DATE, 0::BIGINT)
ORDER BY onset_day NULLS LAST LIMIT 1
