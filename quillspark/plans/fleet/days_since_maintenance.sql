WITH t AS (SELECT DISTINCT ON (truck_id, reading_date) * FROM telemetry),
l AS (SELECT truck_id, reading_date,
             max(CASE WHEN pm_performed THEN reading_date END) OVER (PARTITION BY truck_id ORDER BY reading_date
                 ROWS UNBOUNDED PRECEDING) AS last_pm_date,
             min(reading_date) OVER (PARTITION BY truck_id) AS f FROM t)
SELECT truck_id, reading_date, last_pm_date, date_diff('day', coalesce(last_pm_date, f), reading_date)::BIGINT AS days_since_pm
FROM l
