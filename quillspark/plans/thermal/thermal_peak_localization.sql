WITH p AS (SELECT image_id, component, height, width, fault_x, fault_y, i - 1 AS i, pixels[i] AS v
           FROM thermal_images, range(1, 4097) g(i)
           WHERE is_fault = 1 AND len(pixels) = height * width AND i <= height * width AND fault_x IS NOT NULL AND fault_y IS NOT NULL),
d AS (SELECT *, sqrt((i % width - fault_x) ** 2 + (i // width - fault_y) ** 2) AS far FROM p),
e AS (SELECT image_id, arg_min(far, (-v, i)) FILTER (v IS NOT NULL AND NOT isnan(v)) AS err, avg(far) AS guess FROM d GROUP BY 1),
t AS (SELECT component, err, CASE WHEN err IS NOT NULL THEN guess END AS guess
      FROM thermal_images LEFT JOIN e USING (image_id) WHERE is_fault = 1)
SELECT coalesce(component, 'all') AS component, count(err) AS images, count(*) - count(err) AS unreadable_images,
       avg(err) AS mean_error_px, median(err) AS median_error_px, avg(guess) AS guess_error_px
FROM t GROUP BY GROUPING SETS ((component), ())
