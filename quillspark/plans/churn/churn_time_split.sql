WITH r AS (SELECT customer_id, row_number() OVER (ORDER BY decision_date, customer_id) AS rk, count(*) OVER () AS n FROM subscribers)
SELECT customer_id, CASE WHEN rk <= n - ceil(0.25 * n) THEN 'train' ELSE 'test' END AS split FROM r
