WITH ref AS (SELECT plan_tier, count(*) AS rc FROM scoring_log WHERE scored_on < DATE '2024-02-01' GROUP BY 1),
cur AS (SELECT floor(date_diff('day', DATE '2024-02-01', scored_on) / 7)::BIGINT AS wk, plan_tier, count(*) AS c
        FROM scoring_log WHERE scored_on >= DATE '2024-02-01' AND plan_tier IN (SELECT plan_tier FROM ref) GROUP BY 1, 2),
g AS (SELECT w.wk, r.plan_tier, r.rc FROM (SELECT DISTINCT wk FROM cur) w, ref r),
f AS (SELECT g.wk, g.plan_tier, g.rc, coalesce(cur.c, 0) AS c FROM g LEFT JOIN cur USING (wk, plan_tier)),
s AS (SELECT wk, sum(c) OVER (PARTITION BY wk) AS rows,
             greatest(c / sum(c) OVER (PARTITION BY wk), 1e-4) AS cs, greatest(rc / sum(rc) OVER (PARTITION BY wk), 1e-4) AS rs FROM f)
SELECT (DATE '2024-02-01' + INTERVAL (wk * 7) DAY)::DATE AS week_start, any_value(rows)::BIGINT AS rows,
       sum((cs - rs) * ln(cs / rs)) AS psi, sum((cs - rs) * ln(cs / rs)) > 0.20 AS alert
FROM s GROUP BY wk
