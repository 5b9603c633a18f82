WITH t AS (SELECT DISTINCT ON (truck_id, reading_date) * FROM telemetry),
s AS (SELECT truck_id, min(reading_date) AS f, max(reading_date) AS l, arg_max(truck_class, reading_date) AS truck_class,
             arg_max(site, reading_date) AS site FROM t GROUP BY 1),
g AS (SELECT truck_id, f, truck_class, site, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS reading_date FROM s)
SELECT g.truck_id, g.reading_date, t.truck_id IS NOT NULL AS observed, g.truck_class, g.site,
       t.vibration_rms_mm_s, t.oil_pressure_psi, date_diff('day', g.f, g.reading_date)::BIGINT AS days_in_service
FROM g LEFT JOIN t ON t.truck_id = g.truck_id AND t.reading_date = g.reading_date
