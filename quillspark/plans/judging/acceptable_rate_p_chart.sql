WITH d AS (SELECT rated_on, count(*)::BIGINT AS n, count(*) FILTER (WHERE judge_label >= 4)::BIGINT AS successes
           FROM judge_ratings GROUP BY 1),
p AS (SELECT sum(successes) / sum(n) AS p FROM d WHERE rated_on < DATE '2024-03-01'),
c AS (SELECT d.rated_on, d.n, d.successes, d.successes / d.n AS rate, p.p AS center,
             greatest(0.0, p.p - 3 * sqrt(p.p * (1 - p.p) / d.n)) AS lcl,
             least(1.0, p.p + 3 * sqrt(p.p * (1 - p.p) / d.n)) AS ucl FROM d, p)
SELECT *, rate < lcl AS flagged FROM c
