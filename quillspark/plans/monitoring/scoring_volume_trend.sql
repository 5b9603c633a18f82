WITH d AS (SELECT scored_on, count(*)::BIGINT AS rows FROM scoring_log GROUP BY 1)
SELECT scored_on, rows, avg(rows) OVER (ORDER BY scored_on ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7_mean FROM d
