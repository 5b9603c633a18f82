WITH a AS (SELECT reply_id, risk_score AS s, true_bad AS y FROM judge_ratings WHERE true_bad IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, reply_id) AS rk, count(*) OVER () AS n FROM a),
b AS (SELECT g.b AS decile, round_even(any_value(n) * g.b / 10, 0)::BIGINT AS top_rows FROM r, range(0, 11) g(b) GROUP BY 1),
lb AS (SELECT decile, top_rows, lag(top_rows) OVER (ORDER BY decile) AS prev FROM b),
tot AS (SELECT sum(y) AS P, avg((s - y) * (s - y)) AS brier FROM a)
SELECT lb.decile::BIGINT AS decile, lb.top_rows,
       CASE WHEN tot.P > 0 THEN coalesce((SELECT sum(y) FROM r WHERE rk <= lb.top_rows), 0) / tot.P ELSE 0.0 END AS gain,
       (SELECT avg(s) FROM r WHERE rk > lb.prev AND rk <= lb.top_rows) AS mean_score,
       (SELECT avg(y) FROM r WHERE rk > lb.prev AND rk <= lb.top_rows) AS observed_rate,
       tot.brier
FROM lb, tot
